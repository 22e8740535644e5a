-- uses: column_counts
SELECT *, round_even(1000 * non_null / nullif(total, 0), 0) / 10 AS completeness_pct
FROM column_counts
WHERE column_name IN ('click_id', 'affiliate_session_id', 'user_id',
                      'distinct_id', 'click_id_from_url', 'gclid', 'fbclid')
