-- uses: stream_touch_ingest
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, count(*) AS events,
       count(affiliate_click_id) AS with_click_id, count(affiliate_session_id) AS with_affiliate_session,
       count(web_session_id) AS with_web_session, with_click_id / count(*) AS click_rate
FROM (SELECT *, date_trunc('hour', event_at) - to_hours(unnest(range(6))) AS window_start
      FROM stream_touch_ingest
      WHERE NOT is_late)
GROUP BY window_start
