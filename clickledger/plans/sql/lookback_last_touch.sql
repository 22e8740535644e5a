-- uses: latest_conversions, current_sessions
WITH winners AS (
    SELECT DISTINCT ON (order_id) order_id, event_id, event_at, web_session_id,
           if(click_id = affiliate_click_id, 'exact_click_id', 'exact_affiliate_session') AS method
    FROM latest_conversions o
    JOIN touches t ON click_id = affiliate_click_id OR o.affiliate_session_id = t.affiliate_session_id
    WHERE event_at BETWEEN created_at - INTERVAL 720 HOUR AND created_at
    ORDER BY order_id, method <> 'exact_click_id', event_at DESC, event_id DESC)
SELECT order_id, method AS attribution_method, event_id, event_at, w.web_session_id, channel,
       referral_bonus AS commission_gbp
FROM latest_conversions
LEFT JOIN winners w USING (order_id)
LEFT JOIN current_sessions s ON s.web_session_id = w.web_session_id
