-- uses: conversion_matches
WITH lags AS (
    SELECT o.channel, attribution_method,
           floor(date_diff('microsecond', session_start_at, conversion_at) / 1e6)::BIGINT AS seconds
    FROM conversion_matches o JOIN current_sessions USING (web_session_id)),
grouped AS (
    SELECT channel, attribution_method, count(*) AS orders, count(*) FILTER (seconds < 0) AS negative_lags,
           count(*) FILTER (seconds > 2592000) AS beyond_30_days,
           list(seconds ORDER BY seconds) FILTER (seconds >= 0) AS ranked
    FROM lags
    WHERE seconds IS NOT NULL
    GROUP BY channel, attribution_method)
SELECT * EXCLUDE (ranked),
       ranked[ceil(0.5 * len(ranked))::BIGINT] AS p50_seconds,
       ranked[ceil(0.9 * len(ranked))::BIGINT] AS p90_seconds,
       ranked[ceil(0.99 * len(ranked))::BIGINT] AS p99_seconds
FROM grouped
