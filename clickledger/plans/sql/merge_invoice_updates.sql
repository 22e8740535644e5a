-- uses: staged_invoices
SELECT DISTINCT ON (invoice_id) *, min(updated_at) OVER (PARTITION BY invoice_id) AS first_seen_at
FROM staged_invoices
ORDER BY invoice_id, updated_at DESC, invoice_date, firm_id, invoice_amount_gbp, currency, status
