-- uses: constraint_suite, commission_reconciliation_mart
WITH sizes(model, row_count) AS (
    SELECT 'staged_checkouts', count(*) FROM staged_checkouts
    UNION ALL SELECT 'staged_sessions', count(*) FROM staged_sessions
    UNION ALL SELECT 'staged_touches', count(*) FROM staged_touches
    UNION ALL SELECT 'staged_ledger', count(*) FROM staged_ledger
    UNION ALL SELECT 'staged_invoices', count(*) FROM staged_invoices
    UNION ALL SELECT 'latest_conversions', count(*) FROM latest_conversions
    UNION ALL SELECT 'session_channels', count(*) FROM session_channels
    UNION ALL SELECT 'identity_bridge', count(*) FROM identity_bridge
    UNION ALL SELECT 'conversion_matches', count(*) FROM conversion_matches
    UNION ALL SELECT 'commission_reconciliation', count(*) FROM commission_reconciliation
    UNION ALL SELECT 'conversion_attribution_mart', count(*) FROM conversion_attribution_mart
    UNION ALL SELECT 'commission_daily_mart', count(*) FROM commission_daily_mart
    UNION ALL SELECT 'commission_reconciliation_mart', count(*) FROM commission_reconciliation_mart
    UNION ALL SELECT 'reconciliation_checks_mart', count(*) FROM reconciliation_checks_mart)
SELECT model, if(model LIKE '%mart', 'table', 'view') AS kind, row_count, count(test)::INTEGER AS tests,
       (count(*) FILTER (NOT passed))::INTEGER AS failed_tests
FROM sizes LEFT JOIN constraint_suite USING (model)
GROUP BY ALL
