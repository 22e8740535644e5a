-- uses: log_payloads, latest_conversions
WITH sent AS (
    SELECT DISTINCT ON (order_id) payload ->> 'order_id' AS order_id,
           if(json_type(payload, 'click_id') = 'VARCHAR', payload ->> 'click_id', NULL) AS sent_click_id,
           if(regexp_full_match((payload -> 'commission')::VARCHAR, '"-?\d{1,14}(\.\d{1,3})?"'),
              payload ->> 'commission', NULL)::DECIMAL(18, 3) AS sent_commission
    FROM log_payloads
    WHERE stage = 'postback' AND json_type(payload, 'order_id') = 'VARCHAR' AND order_id <> ''
    ORDER BY order_id, logged_at DESC, log_id DESC)
SELECT order_id, sent_click_id, click_id AS recorded_click_id, sent_commission,
       referral_bonus AS recorded_commission,
       CASE WHEN o.order_id IS NULL THEN 'not_recorded'
            WHEN sent.order_id IS NULL THEN 'no_postback'
            WHEN sent_click_id IS DISTINCT FROM click_id THEN 'click_differs'
            WHEN sent_commission IS DISTINCT FROM referral_bonus THEN 'commission_differs'
            ELSE 'agrees' END AS finding
FROM sent FULL JOIN latest_conversions o USING (order_id)
WHERE sent.order_id IS NOT NULL OR created_at >= (SELECT min(logged_at) FROM tracking_log)
