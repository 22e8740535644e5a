-- uses: commission_anomalies_latest
SELECT (row_number() OVER (ORDER BY revenue_impact DESC, commission_date, firm_id, commission_today,
                                    commission_7d_avg, firm_name))::INTEGER AS impact_rank,
       *, count(*) OVER () AS total_anomalies
FROM commission_anomalies_latest
QUALIFY impact_rank <= 10
