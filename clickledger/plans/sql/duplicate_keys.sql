WITH keys(source, key_value, key_date, row_count, distinct_rows) AS (
    SELECT 'ledger', firm_id, commission_date, count(*), count(DISTINCT r)
    FROM ledger r WHERE commission_date IS NOT NULL GROUP BY firm_id, commission_date
    UNION ALL SELECT 'checkouts', id, NULL, count(*), count(DISTINCT r) FROM checkouts r GROUP BY id
    UNION ALL SELECT 'firms', id, NULL, count(*), count(DISTINCT r) FROM firms r GROUP BY id
    UNION ALL SELECT 'touches', event_id, NULL, count(*), count(DISTINCT r) FROM touches r GROUP BY event_id
    UNION ALL SELECT 'invoices', invoice_id, NULL, count(*), count(DISTINCT r) FROM invoices r GROUP BY invoice_id
    UNION ALL SELECT 'web_sessions', session_id, NULL, count(*), count(DISTINCT r)
              FROM web_sessions r GROUP BY session_id)
SELECT * FROM keys WHERE key_value IS NOT NULL AND row_count > 1
