-- uses: winning_touches, current_sessions
SELECT order_id, created_at AS conversion_at, firm_id, click_id, affiliate_session_id, affiliate_user_id,
       s.web_session_id, visitor_id, channel, gclid, fbclid, utm_source, utm_medium, utm_campaign,
       utm_content AS ad_id, order_price, referral_bonus AS commission_gbp, status AS conversion_status,
       if(method IS NULL, 'unattributed', 'attributed') AS attribution_status, method AS attribution_method
FROM latest_conversions
LEFT JOIN winning_touches w USING (order_id)
LEFT JOIN current_sessions s ON s.web_session_id = w.web_session_id
