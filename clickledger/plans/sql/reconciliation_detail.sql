-- uses: commission_reconciliation
SELECT * FROM commission_reconciliation ORDER BY commission_date DESC NULLS LAST, firm_id
