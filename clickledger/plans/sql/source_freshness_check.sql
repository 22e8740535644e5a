WITH arrivals(source, arrived_at) AS (
    SELECT 'checkouts', loaded_at FROM checkouts
    UNION ALL SELECT 'web_sessions', loaded_at FROM web_sessions
    UNION ALL SELECT 'touches', loaded_at FROM touches
    UNION ALL SELECT 'ledger', loaded_at FROM ledger
    UNION ALL SELECT 'invoices', updated_at FROM invoices
    UNION ALL SELECT unnest(['checkouts', 'web_sessions', 'touches', 'ledger', 'invoices']), NULL),
ages AS (
    SELECT source, TIMESTAMP '2025-06-01 06:00:00' AS check_run_at,
           max(arrived_at) FILTER (arrived_at <= TIMESTAMP '2025-06-01 06:00:00') AS newest_at,
           date_diff('microsecond', newest_at, check_run_at) / 3.6e9 AS hours
    FROM arrivals
    GROUP BY source)
SELECT source, newest_at, 'source_freshness' AS check_name, check_run_at,
       if(hours <= 24, 'P3', 'P2') AS severity, hours AS observed_value, 24::DOUBLE AS threshold,
       if(hours <= 24, 'PASS', 'FAIL') AS status, concat('Source: ', source, ', newest row: ', newest_at) AS details
FROM ages
