-- uses: conversion_matches
WITH judged AS (
    SELECT session_date, s.channel, ifnull(has_conversion, false) AS flagged, count(order_id) > 0 AS credited,
           sum(commission_gbp) AS earned
    FROM current_sessions s LEFT JOIN conversion_matches USING (web_session_id)
    GROUP BY web_session_id, session_date, s.channel, has_conversion)
SELECT session_date, channel, count(*) AS sessions,
       count(*) FILTER (flagged AND credited) AS flagged_and_credited,
       count(*) FILTER (flagged AND NOT credited) AS flagged_only,
       count(*) FILTER (credited AND NOT flagged) AS credited_only,
       ifnull(sum(earned) FILTER (NOT flagged), 0)::DECIMAL(28, 3) AS unflagged_commission
FROM judged
GROUP BY session_date, channel
