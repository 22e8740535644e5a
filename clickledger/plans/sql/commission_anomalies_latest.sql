-- uses: commission_scores
SELECT *
FROM commission_scores
QUALIFY anomaly_flag = 'anomaly' AND max(commission_date) OVER () - commission_date <= 30
