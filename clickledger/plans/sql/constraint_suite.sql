-- uses: staged_touches, conversion_attribution_mart, commission_daily_mart, reconciliation_checks_mart
WITH cells(model, column_name, value) AS (
    SELECT 'staged_checkouts', unnest(['order_id', 'firm_id', 'status']), unnest([order_id, firm_id, status])
    FROM staged_checkouts
    UNION ALL
    SELECT 'staged_sessions', unnest(['session_id', 'visitor_id', 'session_date']),
           unnest([session_id, visitor_id, session_date::VARCHAR])
    FROM staged_sessions
    UNION ALL
    SELECT 'staged_ledger', unnest(['commission_date', 'firm_id', 'commission_amount']),
           unnest([commission_date::VARCHAR, firm_id, commission_amount::VARCHAR])
    FROM staged_ledger
    UNION ALL
    SELECT 'staged_touches', unnest(['event_id', 'event_at']), unnest([event_id, event_at::VARCHAR])
    FROM staged_touches
    UNION ALL
    SELECT 'latest_conversions', unnest(['order_id', 'firm_id']), unnest([order_id, firm_id])
    FROM latest_conversions
    UNION ALL
    SELECT 'session_channels', unnest(['web_session_id', 'visitor_id']), unnest([web_session_id, visitor_id])
    FROM session_channels
    UNION ALL
    SELECT 'identity_bridge', unnest(['event_id', 'match_method', 'match_priority']),
           unnest([event_id, match_method, match_priority::VARCHAR])
    FROM identity_bridge
    UNION ALL
    SELECT 'conversion_matches', 'order_id', order_id FROM conversion_matches
    UNION ALL
    SELECT 'conversion_attribution_mart', unnest(['order_id', 'firm_id']), unnest([order_id, firm_id])
    FROM conversion_attribution_mart
    UNION ALL
    SELECT 'commission_daily_mart', unnest(['commission_date', 'firm_id']),
           unnest([commission_date::VARCHAR, firm_id])
    FROM commission_daily_mart
    UNION ALL
    SELECT 'reconciliation_checks_mart', unnest(['check_name', 'check_run_at', 'severity', 'status']),
           unnest([check_name, check_run_at::VARCHAR, severity, status])
    FROM reconciliation_checks_mart),
required(model, names, unique_name) AS (VALUES
    ('staged_checkouts', ['order_id', 'firm_id'], 'order_id'),
    ('staged_sessions', ['session_id', 'visitor_id', 'session_date'], 'session_id'),
    ('staged_ledger', ['commission_date', 'firm_id', 'commission_amount'], NULL),
    ('staged_touches', ['event_id', 'event_at'], 'event_id'),
    ('latest_conversions', ['order_id', 'firm_id'], 'order_id'),
    ('session_channels', ['web_session_id', 'visitor_id'], 'web_session_id'),
    ('identity_bridge', ['event_id'], NULL),
    ('conversion_matches', ['order_id'], 'order_id'),
    ('conversion_attribution_mart', ['order_id', 'firm_id'], 'order_id'),
    ('commission_daily_mart', ['commission_date', 'firm_id'], NULL),
    ('reconciliation_checks_mart', ['check_name', 'check_run_at'], NULL)),
tests(model, column_name, test, accepted) AS (
    SELECT model, unnest(names), 'not_null', NULL FROM required
    UNION ALL
    SELECT model, unique_name, 'unique', NULL FROM required WHERE unique_name IS NOT NULL
    UNION ALL
    VALUES ('staged_checkouts', 'status', 'accepted_values', ['active', 'refunded', 'denied']),
           ('identity_bridge', 'match_method', 'accepted_values',
            ['exact_click_id', 'exact_affiliate_session', 'user_fallback']),
           ('identity_bridge', 'match_priority', 'accepted_values', ['1', '2', '3', '99']),
           ('reconciliation_checks_mart', 'severity', 'accepted_values', ['P1', 'P2', 'P3']),
           ('reconciliation_checks_mart', 'status', 'accepted_values', ['PASS', 'FAIL'])),
occurrences AS (SELECT model, column_name, value, count(*) AS n FROM cells GROUP BY ALL)
SELECT model, column_name, test,
       ifnull(sum(CASE WHEN value IS NULL THEN if(test = 'not_null', n, 0)
                       WHEN test = 'unique' THEN (n > 1)::INTEGER
                       WHEN test = 'accepted_values' THEN (NOT list_contains(accepted, value))::INTEGER
                  END), 0)::BIGINT AS failures,
       failures = 0 AS passed
FROM tests LEFT JOIN occurrences USING (model, column_name)
GROUP BY model, column_name, test
