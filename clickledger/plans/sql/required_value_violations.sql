WITH cells(source, column_name, is_missing, record_label, loaded_at) AS (
    SELECT 'checkouts', unnest(['id', 'firm_id']), unnest([id IS NULL, firm_id IS NULL]), id, loaded_at
    FROM checkouts
    UNION ALL
    SELECT 'web_sessions', unnest(['session_id', 'distinct_id', 'session_date']),
           unnest([session_id IS NULL, distinct_id IS NULL, session_date IS NULL]), session_id, loaded_at
    FROM web_sessions
    UNION ALL
    SELECT 'touches', unnest(['event_id', 'event_at']), unnest([event_id IS NULL, event_at IS NULL]),
           event_id, loaded_at
    FROM touches
    UNION ALL
    SELECT 'ledger', unnest(['commission_date', 'firm_id', 'commission_amount']),
           unnest([commission_date IS NULL, firm_id IS NULL, commission_amount IS NULL]), firm_name, loaded_at
    FROM ledger)
SELECT * EXCLUDE (is_missing) FROM cells WHERE is_missing
