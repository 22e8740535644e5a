-- uses: commission_reconciliation
WITH open_days AS (
    SELECT firm_id, commission_date, sum(commission_amount)::DECIMAL(28, 3) AS ledger_commission
    FROM ledger ANTI JOIN invoice_totals USING (firm_id, commission_date)
    GROUP BY ALL
    HAVING ledger_commission <> 0),
loose AS (
    SELECT DISTINCT invoice_id, i.firm_id, invoice_date, invoice_amount_gbp
    FROM counted_invoices i
    JOIN commission_reconciliation r ON r.firm_id = i.firm_id AND commission_date = invoice_date
    WHERE reconciliation_status = 'mismatch')
SELECT *, (invoice_date - commission_date)::INTEGER AS shift_days
FROM open_days JOIN loose USING (firm_id)
WHERE abs(shift_days) BETWEEN 1 AND 7 AND abs(invoice_amount_gbp - ledger_commission) <= 0.01
QUALIFY 1 = rank() OVER (PARTITION BY firm_id, commission_date
                         ORDER BY abs(shift_days), invoice_date, invoice_id, invoice_amount_gbp)
    AND 1 = rank() OVER (PARTITION BY invoice_id, firm_id, invoice_date, invoice_amount_gbp
                         ORDER BY abs(shift_days), commission_date)
