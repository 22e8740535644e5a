SELECT 'checkouts' AS source, count(*) AS row_count, 14 AS column_count FROM checkouts
UNION ALL SELECT 'web_sessions', count(*), 18 FROM web_sessions
UNION ALL SELECT 'touches', count(*), 14 FROM touches
UNION ALL SELECT 'ledger', count(*), 6 FROM ledger
UNION ALL SELECT 'invoices', count(*), 7 FROM invoices
UNION ALL SELECT 'firms', count(*), 2 FROM firms
