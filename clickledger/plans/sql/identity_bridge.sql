WITH kept AS (
    SELECT DISTINCT ON (affiliate_click_id, web_session_id) *,
           list_position([affiliate_click_id NOTNULL, affiliate_session_id NOTNULL, true], true) AS strength
    FROM touches
    WHERE coalesce(affiliate_click_id, affiliate_session_id, visitor_id) IS NOT NULL
    ORDER BY affiliate_click_id, web_session_id, event_at DESC NULLS LAST, event_id DESC)
SELECT event_id, event_at, affiliate_click_id, affiliate_session_id, web_session_id, visitor_id, gclid,
       fbclid, COLUMNS('^utm_'),
       ['exact_click_id', 'exact_affiliate_session', 'user_fallback'][strength] AS match_method,
       strength::INTEGER AS match_priority
FROM kept
