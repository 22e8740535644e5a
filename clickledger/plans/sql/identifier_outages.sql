WITH cells(day, source, column_name, value) AS (
    SELECT created_at::DATE, 'checkouts', unnest(['click_id', 'affiliate_session_id', 'user_id']),
           unnest([click_id, affiliate_session_id, user_id])
    FROM checkouts
    UNION ALL
    SELECT event_at::DATE, 'touches',
           unnest(['affiliate_click_id', 'affiliate_session_id', 'visitor_id', 'web_session_id']),
           unnest([affiliate_click_id, affiliate_session_id, visitor_id, web_session_id])
    FROM touches
    UNION ALL
    SELECT session_date, 'web_sessions', unnest(['session_id', 'distinct_id', 'click_id_from_url']),
           unnest([session_id, distinct_id, click_id_from_url])
    FROM web_sessions),
days AS (
    SELECT day, source, column_name, count(*) - count(value) AS missing, count(*) AS total
    FROM cells
    WHERE day IS NOT NULL
    GROUP BY ALL),
compared AS (
    SELECT d.*, sum(b.missing) AS missing_before, sum(b.total) AS total_before
    FROM days d
    LEFT JOIN days b ON b.source = d.source AND b.column_name = d.column_name AND d.day - b.day BETWEEN 1 AND 14
    GROUP BY ALL)
SELECT day, source, column_name, missing, total, missing / total AS missing_rate,
       missing_before / total_before AS usual_rate,
       (missing_rate - usual_rate) / nullif(sqrt(pooled * (1 - pooled) * (1 / total + 1 / total_before)), 0)
           AS z_score,
       ifnull(z_score >= 4 AND missing_rate - usual_rate >= 0.05, false) AS is_outage
FROM (SELECT *, (missing + missing_before) / (total + total_before) AS pooled FROM compared)
