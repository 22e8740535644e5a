-- uses: conversion_matches
WITH journeys AS (
    SELECT order_id, s.channel, ifnull(commission_gbp, 0)::DOUBLE AS amount,
           row_number() OVER (PARTITION BY order_id ORDER BY session_start_at, s.web_session_id) AS step,
           count(*) OVER (PARTITION BY order_id) AS steps,
           0.5 ** (date_diff('microsecond', session_start_at, conversion_at) / 8.64e10 / 7) AS freshness
    FROM conversion_matches
    JOIN current_sessions s USING (visitor_id)
    WHERE session_start_at BETWEEN conversion_at - INTERVAL 720 HOUR AND conversion_at),
shares AS (
    SELECT channel, amount, (step = 1)::DOUBLE AS first_touch, (step = steps)::DOUBLE AS last_touch,
           1 / steps AS linear, freshness / sum(freshness) OVER (PARTITION BY order_id) AS time_decay
    FROM journeys)
SELECT model, channel, sum(weight) AS conversions, sum(weight * amount) AS commission
FROM (UNPIVOT shares ON first_touch, last_touch, linear, time_decay INTO NAME model VALUE weight)
GROUP BY ALL
