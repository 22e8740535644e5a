-- uses: conversion_matches
WITH scopes(order_date, orders, attributed) AS (
    SELECT conversion_at::DATE, count(*), count(attribution_method)
    FROM conversion_matches WHERE conversion_at IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT NULL, count(*), count(attribution_method) FROM conversion_matches)
SELECT * EXCLUDE (passed), 'attribution_completeness' AS check_name,
       TIMESTAMP '2025-06-01 06:00:00' AS check_run_at, if(passed, 'P3', 'P2') AS severity,
       attributed / nullif(orders, 0) AS observed_value, 0.7::DOUBLE AS threshold,
       if(passed, 'PASS', 'FAIL') AS status,
       concat('Date: ', ifnull(order_date::VARCHAR, 'all'), ', attributed: ', attributed, ' of ', orders) AS details
FROM (SELECT *, orders > 0 AND 10 * attributed >= 7 * orders AS passed FROM scopes)
