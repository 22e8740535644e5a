-- uses: stream_touch_ingest
WITH pauses AS (
    SELECT *, event_at - lag(event_at) OVER (PARTITION BY visitor_id ORDER BY event_at, event_id) AS pause
    FROM stream_touch_ingest
    WHERE visitor_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY visitor_id ORDER BY event_at, event_id) AS visit
    FROM pauses)
SELECT visitor_id, min(event_at) AS visit_start, max(event_at) AS visit_end, count(*) AS events,
       any_value(affiliate_click_id ORDER BY event_at DESC, event_id DESC) AS last_click_id,
       count(*) FILTER (event_type = 'checkout_start') > 0 AS reached_checkout
FROM numbered
GROUP BY visitor_id, visit
