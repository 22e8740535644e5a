SELECT * REPLACE (
    if(regexp_full_match(invoice_date, '(?s)\d{4}-\d\d-\d\d([ T].*)?') AND invoice_date NOT LIKE '0000%',
       TRY_CAST(invoice_date[:10] AS DATE), NULL) AS invoice_date,
    TRY_CAST(round(TRY_CAST(invoice_amount_gbp::VARCHAR AS DECIMAL(38, 20)), 3) AS DECIMAL(18, 3))
        AS invoice_amount_gbp,
    upper(currency) AS currency,
    lower(status) AS status)
FROM invoices
