SELECT created_at::DATE AS commission_date, firm_id, name AS firm_name,
       ifnull(sum(order_price), 0)::DECIMAL(28, 3) AS sales_amount,
       ifnull(sum(referral_bonus), 0)::DECIMAL(28, 3) AS commission_amount
FROM checkouts LEFT JOIN firms ON firms.id = firm_id
WHERE created_at IS NOT NULL AND firm_id IS NOT NULL
GROUP BY ALL
