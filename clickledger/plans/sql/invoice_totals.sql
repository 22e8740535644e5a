-- uses: counted_invoices
SELECT invoice_date AS commission_date, firm_id,
       ifnull(sum(invoice_amount_gbp), 0)::DECIMAL(28, 3) AS invoiced_commission
FROM counted_invoices
GROUP BY ALL
