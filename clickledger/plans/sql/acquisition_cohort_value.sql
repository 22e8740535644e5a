-- uses: conversion_matches
WITH purchases AS (
    SELECT affiliate_user_id, commission_gbp, conversion_at,
           date_trunc('month', first(conversion_at) OVER buyer)::DATE AS cohort_month,
           first(channel) OVER buyer AS channel
    FROM conversion_matches
    WHERE conversion_status = 'active' AND affiliate_user_id IS NOT NULL AND conversion_at IS NOT NULL
    WINDOW buyer AS (PARTITION BY affiliate_user_id ORDER BY conversion_at, order_id)),
months AS (
    SELECT cohort_month, channel, date_diff('month', cohort_month, conversion_at)::INTEGER AS months_since,
           cohort_size, count(DISTINCT affiliate_user_id) AS buyers, count(*) AS orders,
           ifnull(sum(commission_gbp), 0)::DECIMAL(28, 3) AS commission
    FROM (SELECT *, count(DISTINCT affiliate_user_id) OVER (PARTITION BY cohort_month, channel) AS cohort_size
          FROM purchases)
    GROUP BY ALL)
SELECT *, sum(commission) OVER (PARTITION BY cohort_month, channel ORDER BY months_since) / cohort_size
              AS value_per_buyer
FROM months
