-- uses: conversion_matches
SELECT order_id, conversion_at, attribution_status,
       CASE WHEN method IS NOT NULL
                THEN if(w.web_session_id IS NULL, 'touch_without_session', 'session_not_loaded')
            WHEN coalesce(click_id, affiliate_session_id) IS NULL THEN 'no_identifiers'
            WHEN affiliate_session_id IN (SELECT affiliate_session_id FROM touches) THEN 'evicted_from_bridge'
            WHEN lower(trim(click_id, ' ')) IN (SELECT lower(trim(affiliate_click_id, ' ')) FROM touches)
                THEN 'click_id_spelling'
            ELSE 'never_captured' END AS reason,
       commission_gbp
FROM conversion_matches o LEFT JOIN winning_touches w USING (order_id)
WHERE o.web_session_id IS NULL
