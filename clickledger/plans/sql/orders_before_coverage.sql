SELECT cutoff_date, count(id) AS order_rows, count(id) - count(affiliate_session_id) AS gap_rows
FROM (SELECT min(session_date) AS cutoff_date FROM web_sessions)
LEFT JOIN checkouts ON created_at < cutoff_date
GROUP BY cutoff_date
