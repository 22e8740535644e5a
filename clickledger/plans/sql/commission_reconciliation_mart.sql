-- uses: commission_reconciliation
SELECT * FROM commission_reconciliation
