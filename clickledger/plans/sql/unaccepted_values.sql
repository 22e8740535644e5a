SELECT status, count(*) AS row_count, count(DISTINCT id) AS orders
FROM checkouts
WHERE status NOT IN ('active', 'refunded', 'denied')
GROUP BY status
