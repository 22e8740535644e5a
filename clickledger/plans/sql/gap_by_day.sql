-- uses: gap_orders
SELECT order_date, count(*) AS conversions, ifnull(sum(referral_bonus), 0)::DECIMAL(28, 3) AS commission
FROM gap_orders
WHERE order_date IS NOT NULL
GROUP BY order_date
