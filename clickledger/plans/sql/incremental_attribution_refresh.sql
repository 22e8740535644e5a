-- uses: conversion_matches
WITH early_orders AS (
    SELECT DISTINCT ON (id) *
    FROM checkouts
    WHERE loaded_at < DATE '2025-05-01'
    ORDER BY id, created_at DESC NULLS LAST, loaded_at DESC, click_id, affiliate_session_id, user_id, firm_id,
             status, order_price, referral_bonus),
early_bridge AS (
    SELECT DISTINCT ON (affiliate_click_id, web_session_id) *
    FROM touches
    WHERE loaded_at < DATE '2025-05-01'
      AND coalesce(affiliate_click_id, affiliate_session_id, visitor_id) IS NOT NULL
    ORDER BY affiliate_click_id, web_session_id, event_at DESC NULLS LAST, event_id DESC),
early_sessions AS (
    SELECT DISTINCT ON (session_id) session_id, channel
    FROM staged_sessions
    WHERE loaded_at < DATE '2025-05-01'
    ORDER BY session_id, session_start_at DESC NULLS LAST, loaded_at DESC, visitor_id, session_date,
             session_duration_seconds, events_in_session, click_id_from_url, gclid, fbclid, utm_source),
first_build AS (
    SELECT DISTINCT ON (id) id AS order_id, session_id, channel, referral_bonus, status,
           CASE WHEN click_id = affiliate_click_id THEN 'exact_click_id'
                WHEN event_id IS NOT NULL THEN 'exact_affiliate_session' END AS method
    FROM early_orders o
    LEFT JOIN early_bridge b ON click_id = affiliate_click_id OR o.affiliate_session_id = b.affiliate_session_id
    LEFT JOIN early_sessions ON session_id = web_session_id
    ORDER BY id, method <> 'exact_click_id', event_at DESC NULLS LAST, event_id DESC)
SELECT order_id, attribution_method, web_session_id, m.channel, commission_gbp, conversion_status,
       CASE WHEN f.order_id IS NULL THEN 'new'
            WHEN (attribution_method, web_session_id, m.channel, commission_gbp, conversion_status)
                 IS DISTINCT FROM (method, session_id, f.channel, referral_bonus, status) THEN 'restated'
            ELSE 'same' END AS outcome
FROM conversion_matches m LEFT JOIN first_build f USING (order_id)
