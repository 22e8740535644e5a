-- uses: latest_conversions
SELECT created_at::DATE AS commission_date, firm_id, count(*) AS orders,
       count(*) FILTER (status = 'active') AS active_orders,
       ifnull(sum(order_price) FILTER (status = 'active'), 0)::DECIMAL(28, 3) AS active_sales,
       ifnull(sum(referral_bonus) FILTER (status = 'active'), 0)::DECIMAL(28, 3) AS active_commission
FROM latest_conversions
WHERE created_at IS NOT NULL AND firm_id IS NOT NULL
GROUP BY commission_date, firm_id
