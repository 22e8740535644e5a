-- uses: latest_conversions
WITH figures AS (
    SELECT (SELECT count(*) FROM (SELECT id FROM checkouts GROUP BY id HAVING count(*) > 1)) AS repeated,
           count(*) - count(DISTINCT id) AS surplus_rows,
           ifnull(sum(referral_bonus), 0) - (SELECT ifnull(sum(referral_bonus), 0) FROM latest_conversions)
               AS surplus
    FROM checkouts)
SELECT 'duplicate_conversion' AS check_name, TIMESTAMP '2025-06-01 06:00:00' AS check_run_at,
       if(repeated > 0, 'P2', 'P3') AS severity, repeated::DOUBLE AS observed_value, 0::DOUBLE AS threshold,
       if(repeated > 0, 'FAIL', 'PASS') AS status,
       concat('Orders delivered more than once: ', repeated, ', surplus rows: ', surplus_rows) AS details,
       surplus_rows, surplus::DECIMAL(28, 3) AS surplus_commission
FROM figures
