-- uses: commission_reconciliation
SELECT commission_date, firm_id, variance,
       CASE WHEN commission_date IS NULL OR firm_id IS NULL THEN 'missing_key'
            WHEN bookings IS NULL THEN 'no_ledger_row'
            WHEN bookings > 1 THEN 'repeated_ledger_row'
            WHEN booked IS NULL THEN 'no_ledger_amount'
            WHEN issued IS NULL THEN 'no_invoice'
            WHEN repeats IS NULL THEN 'only_excluded_invoices'
            WHEN repeats > 0 THEN 'repeated_invoice'
            WHEN is_foreign THEN 'foreign_currency'
            ELSE 'amount_differs' END AS cause
FROM commission_reconciliation
LEFT JOIN (SELECT commission_date, firm_id, count(*) AS bookings, sum(commission_amount) AS booked
           FROM ledger GROUP BY ALL) USING (commission_date, firm_id)
LEFT JOIN (SELECT invoice_date AS commission_date, firm_id, count(*) AS issued
           FROM staged_invoices GROUP BY ALL) USING (commission_date, firm_id)
LEFT JOIN (SELECT invoice_date AS commission_date, firm_id, count(*) - count(DISTINCT invoice_id) AS repeats,
                  bool_or(currency <> 'GBP') AS is_foreign
           FROM counted_invoices GROUP BY ALL) USING (commission_date, firm_id)
WHERE reconciliation_status = 'mismatch'
