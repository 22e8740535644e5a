-- uses: commission_anomalies_latest, conversion_matches
WITH channels AS (
    SELECT a.firm_id, commission_date, channel,
           ifnull(sum(commission_gbp) FILTER (conversion_at::DATE = commission_date), 0)::DECIMAL(28, 3)
               AS day_commission,
           ifnull(sum(commission_gbp) FILTER (conversion_at::DATE < commission_date), 0)::DECIMAL(28, 3)
               AS prior_commission
    FROM (SELECT DISTINCT firm_id, commission_date FROM commission_anomalies_latest) a
    JOIN conversion_matches o
      ON o.firm_id = a.firm_id AND commission_date - conversion_at::DATE BETWEEN 0 AND 7
    WHERE conversion_status = 'active'
    GROUP BY a.firm_id, commission_date, channel)
SELECT *, (7 * day_commission - prior_commission) / 7 AS movement,
       (rank() OVER (PARTITION BY firm_id, commission_date
                     ORDER BY abs(7 * day_commission - prior_commission) DESC))::INTEGER AS driver_rank
FROM channels
