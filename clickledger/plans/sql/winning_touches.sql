-- uses: latest_conversions, identity_bridge
SELECT DISTINCT ON (o.order_id) o.order_id, b.event_id, b.web_session_id,
       if(o.click_id = b.affiliate_click_id, 'exact_click_id', 'exact_affiliate_session') AS method
FROM latest_conversions o
JOIN identity_bridge b
  ON o.click_id = b.affiliate_click_id OR o.affiliate_session_id = b.affiliate_session_id
ORDER BY o.order_id, method <> 'exact_click_id', b.event_at DESC NULLS LAST, b.event_id DESC
