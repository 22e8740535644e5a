-- uses: invoice_totals, merge_invoice_updates
WITH days AS (
    SELECT firm_id, commission_date,
           (SELECT ifnull(sum(commission_amount), 0)::DECIMAL(28, 3) FROM ledger l
            WHERE l.firm_id = t.firm_id AND l.commission_date = t.commission_date) AS ledger_commission,
           invoiced_commission AS all_versions,
           (SELECT ifnull(sum(invoice_amount_gbp), 0)::DECIMAL(28, 3) FROM merge_invoice_updates i
            WHERE i.firm_id = t.firm_id AND i.invoice_date = t.commission_date
              AND status <> 'void' AND status <> 'cancelled') AS current_only
    FROM invoice_totals t
    WHERE firm_id IS NOT NULL AND commission_date IS NOT NULL)
SELECT *,
       if(100 * abs(all_versions - ledger_commission) <= 1, 'matched',
          if(50 * abs(all_versions - ledger_commission) <= abs(ledger_commission),
             'within_tolerance', 'mismatch')) AS status_on_all_versions,
       if(100 * abs(current_only - ledger_commission) <= 1, 'matched',
          if(50 * abs(current_only - ledger_commission) <= abs(ledger_commission),
             'within_tolerance', 'mismatch')) AS status_on_current_only
FROM days
WHERE all_versions <> current_only
