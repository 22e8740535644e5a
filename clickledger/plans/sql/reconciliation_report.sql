-- uses: commission_reconciliation
SELECT reconciliation_status, count(*) AS row_count FROM commission_reconciliation GROUP BY ALL
