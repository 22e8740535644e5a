-- uses: reconciliation_checks_mart, source_freshness_check, commission_completeness_check
-- uses: duplicate_conversion_check, attribution_completeness_check
WITH checks(check_name, results, failures) AS (
    SELECT 'invoice_reconciliation', count(*), count(nullif(status, 'PASS')) FROM reconciliation_checks_mart
    UNION ALL
    SELECT 'source_freshness', count(*), count(nullif(status, 'PASS')) FROM source_freshness_check
    UNION ALL
    SELECT 'commission_completeness', count(*), count(nullif(status, 'PASS')) FROM commission_completeness_check
    UNION ALL
    SELECT 'duplicate_conversion', count(*), count(nullif(status, 'PASS')) FROM duplicate_conversion_check
    UNION ALL
    SELECT 'attribution_completeness', count(*), count(nullif(status, 'PASS')) FROM attribution_completeness_check)
SELECT check_name, TIMESTAMP '2025-06-01 06:00:00' AS check_run_at, results, failures,
       if(failures > 0, 'FAIL', 'PASS') AS status
FROM checks
