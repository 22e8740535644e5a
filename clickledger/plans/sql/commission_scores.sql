-- uses: trailing_scores
SELECT * EXCLUDE (history) FROM trailing_scores WHERE history = 'all'
