-- uses: conversion_matches
SELECT order_id, count(s.web_session_id) AS candidates,
       first(s.web_session_id ORDER BY session_start_at DESC, s.web_session_id DESC) AS nearest_session_id,
       nearest_session_id = o.web_session_id AS agrees
FROM conversion_matches o
LEFT JOIN (SELECT * FROM current_sessions WHERE has_checkout_started) s
       ON session_start_at BETWEEN conversion_at - INTERVAL 30 MINUTE AND conversion_at
GROUP BY order_id, o.web_session_id
