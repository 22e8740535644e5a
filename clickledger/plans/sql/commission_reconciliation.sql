-- uses: invoice_totals
WITH sides AS (
    SELECT commission_date, firm_id, firm_name,
           ifnull(commission_amount, 0) AS ledger_commission,
           ifnull(invoiced_commission, 0) AS invoiced_commission
    FROM ledger FULL JOIN invoice_totals USING (commission_date, firm_id))
SELECT *,
       (invoiced_commission - ledger_commission)::DECIMAL(28, 3) AS variance,
       if(ledger_commission <> 0, variance / ledger_commission, NULL) AS variance_pct,
       if(100 * abs(variance) <= 1, 'matched',
          if(50 * abs(variance) <= abs(ledger_commission), 'within_tolerance', 'mismatch'))
           AS reconciliation_status
FROM sides
