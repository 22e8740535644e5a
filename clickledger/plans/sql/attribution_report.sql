-- uses: conversion_matches
SELECT 'attribution_status' AS section, attribution_status AS label, count(*) AS conversions
FROM conversion_matches GROUP BY ALL
UNION ALL
SELECT 'match_method', attribution_method, count(*) FROM conversion_matches GROUP BY ALL
