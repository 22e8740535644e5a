-- uses: conversion_matches
SELECT order_id, attribution_method, commission_gbp, count(*) AS candidates,
       count(DISTINCT b.visitor_id) AS visitors, count(DISTINCT s.channel) AS channels,
       count(*) FILTER (event_at > conversion_at) AS later_candidates
FROM conversion_matches o
JOIN identity_bridge b
  ON if(attribution_method = 'exact_click_id',
        click_id = affiliate_click_id, o.affiliate_session_id = b.affiliate_session_id)
LEFT JOIN current_sessions s ON s.web_session_id = b.web_session_id
GROUP BY order_id, attribution_method, commission_gbp
HAVING candidates > 1
