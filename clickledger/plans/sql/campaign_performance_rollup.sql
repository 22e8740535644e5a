-- uses: conversion_matches
SELECT ['ad', 'campaign', 'channel', 'total'][1 + bit_count(grouping(channel, utm_campaign, ad_id))] AS level,
       channel, utm_campaign, ad_id, count(*) AS conversions,
       ifnull(sum(order_price), 0)::DECIMAL(28, 3) AS sales,
       ifnull(sum(commission_gbp), 0)::DECIMAL(28, 3) AS commission,
       count(*) FILTER (conversion_status = 'active') AS active_conversions,
       ifnull(sum(commission_gbp) FILTER (conversion_status = 'active'), 0)::DECIMAL(28, 3) AS active_commission
FROM conversion_matches
GROUP BY ROLLUP (channel, utm_campaign, ad_id)
