-- uses: trailing_scores
SELECT * EXCLUDE (history)
FROM trailing_scores
WHERE history = 'recent' AND anomaly_flag = 'anomaly' AND commission_date >= DATE '2025-06-01' - 30
