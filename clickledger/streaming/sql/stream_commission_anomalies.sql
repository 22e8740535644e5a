-- uses: commission_scores
SELECT * EXCLUDE (anomaly_flag) FROM commission_scores WHERE anomaly_flag = 'anomaly'
