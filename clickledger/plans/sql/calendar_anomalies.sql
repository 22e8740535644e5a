WITH booked AS (
    SELECT firm_id, commission_date, ifnull(sum(commission_amount), 0) AS amount
    FROM ledger
    WHERE firm_id IS NOT NULL AND commission_date IS NOT NULL
    GROUP BY ALL),
calendar AS (
    SELECT firm_id,
           unnest(generate_series(min(commission_date), (SELECT max(commission_date) FROM booked),
                                  INTERVAL 1 DAY))::DATE AS commission_date
    FROM booked
    GROUP BY firm_id),
series AS (
    SELECT firm_id, commission_date, amount IS NOT NULL AS has_ledger_row,
           ifnull(amount, 0)::DECIMAL(28, 3) AS commission_today,
           sum(amount) OVER week AS total, count(*) OVER week AS days
    FROM calendar LEFT JOIN booked USING (firm_id, commission_date)
    WINDOW week AS (PARTITION BY firm_id ORDER BY commission_date ROWS 7 PRECEDING EXCLUDE CURRENT ROW))
SELECT * EXCLUDE (total, days), total / 7 AS commission_7d_avg,
       (7 * commission_today - total) / total AS pct_change_vs_7d_avg,
       abs(7 * commission_today - total) / 7 AS revenue_impact
FROM series
WHERE days = 7 AND total <> 0 AND 5 * abs(7 * commission_today - total) > 2 * abs(total)
