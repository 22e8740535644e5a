-- Ledger rows scored twice: over all history, and over the 37 days before 2025-06-01 and after.
WITH windows AS (
    SELECT history, commission_date, firm_id, firm_name, commission_amount AS commission_today,
           sum(commission_amount) OVER earlier AS total, count(commission_amount) OVER earlier AS n,
           commission_amount::DECIMAL(28, 3) * n::INTEGER - total AS scaled_change
    FROM ledger
    JOIN (VALUES ('all', DATE '0001-01-01'), ('recent', DATE '2025-06-01' - 37)) spans(history, since)
      ON commission_date >= since
    WINDOW earlier AS (PARTITION BY history, firm_id ORDER BY commission_date, commission_amount, firm_name
                       ROWS 7 PRECEDING EXCLUDE CURRENT ROW))
SELECT * EXCLUDE (total, n, scaled_change),
       total / nullif(n, 0) AS commission_7d_avg,
       scaled_change / nullif(total, 0) AS pct_change_vs_7d_avg,
       if(total <> 0 AND 5 * abs(scaled_change) > 2 * abs(total), 'anomaly', 'normal') AS anomaly_flag,
       abs(scaled_change) * (420 // nullif(n, 0))::INTEGER / 420 AS revenue_impact
FROM windows
