-- uses: latest_conversions, invoice_totals
WITH days AS (
    SELECT firm_id, commission_date, ifnull(earned, 0)::DECIMAL(28, 3) AS order_commission,
           ifnull(booked, 0)::DECIMAL(28, 3) AS ledger_commission,
           ifnull(invoiced_commission, 0) AS invoiced_commission
    FROM (SELECT firm_id, created_at::DATE AS commission_date, sum(referral_bonus) AS earned
          FROM latest_conversions WHERE status = 'active' GROUP BY ALL)
    FULL JOIN (SELECT firm_id, commission_date, sum(commission_amount) AS booked FROM ledger GROUP BY ALL)
         USING (firm_id, commission_date)
    FULL JOIN invoice_totals USING (firm_id, commission_date)
    WHERE firm_id IS NOT NULL AND commission_date IS NOT NULL)
SELECT *,
       if(100 * abs(ledger_commission - order_commission) <= 1, 'matched',
          if(50 * abs(ledger_commission - order_commission) <= abs(order_commission),
             'within_tolerance', 'mismatch')) AS booking_status,
       if(100 * abs(invoiced_commission - ledger_commission) <= 1, 'matched',
          if(50 * abs(invoiced_commission - ledger_commission) <= abs(ledger_commission),
             'within_tolerance', 'mismatch')) AS billing_status,
       (sum(ledger_commission - invoiced_commission)
            OVER (PARTITION BY firm_id ORDER BY commission_date))::DECIMAL(28, 3) AS unbilled_balance
FROM days
