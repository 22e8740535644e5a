SELECT 'checkouts' AS source, *, (SELECT count(*) FROM checkouts) AS total
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM checkouts) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
UNION ALL
SELECT 'web_sessions', *, (SELECT count(*) FROM web_sessions)
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM web_sessions) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
