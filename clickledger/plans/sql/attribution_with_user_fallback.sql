-- uses: winning_touches, current_sessions
WITH winners AS (
    SELECT * FROM winning_touches
    UNION ALL
    (SELECT DISTINCT ON (order_id) order_id, event_id, web_session_id, 'user_fallback'
     FROM latest_conversions
     ANTI JOIN winning_touches USING (order_id)
     JOIN user_links ON user_id = affiliate_user_id
     JOIN identity_bridge USING (visitor_id)
     ORDER BY order_id, event_at DESC NULLS LAST, event_id DESC))
SELECT order_id, if(method IS NULL, 'unattributed', 'attributed') AS attribution_status,
       method AS attribution_method, event_id, s.web_session_id, channel, utm_campaign,
       referral_bonus AS commission_gbp
FROM latest_conversions
LEFT JOIN winners w USING (order_id)
LEFT JOIN current_sessions s ON s.web_session_id = w.web_session_id
