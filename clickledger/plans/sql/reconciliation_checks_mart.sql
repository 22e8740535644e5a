-- uses: commission_reconciliation
SELECT 'invoice_reconciliation' AS check_name, TIMESTAMP '2025-06-01 06:00:00' AS check_run_at,
       if(failed, 'P1', 'P3') AS severity, abs(variance_pct) AS observed_value, 0.02::DOUBLE AS threshold,
       if(failed, 'FAIL', 'PASS') AS status,
       format('Firm: {}, date: {}, variance: {}',
              ifnull(firm_id, ''), ifnull(commission_date::VARCHAR, ''), variance::VARCHAR) AS details
FROM (SELECT *, reconciliation_status = 'mismatch' AS failed FROM commission_reconciliation)
