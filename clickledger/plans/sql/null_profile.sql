-- uses: column_counts
SELECT source, column_name, total - non_null AS null_count,
       round_even(1000 * null_count / total, 0) / 10 AS null_pct
FROM column_counts
WHERE non_null < total
