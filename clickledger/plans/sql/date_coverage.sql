SELECT *, (max_date - min_date + 1)::INTEGER AS days_inclusive
FROM (SELECT 'checkouts' AS source, min(created_at)::DATE AS min_date, max(created_at)::DATE AS max_date
      FROM checkouts
      UNION ALL
      SELECT 'web_sessions', min(session_date), max(session_date) FROM web_sessions)
