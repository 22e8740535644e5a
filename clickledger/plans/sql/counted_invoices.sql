-- uses: staged_invoices
SELECT * FROM staged_invoices WHERE status <> 'void' AND status <> 'cancelled'
