-- Every combination of gap and category that occur apart, with its count and margins.
WITH observations AS (
    UNPIVOT (
        SELECT affiliate_session_id IS NULL AS is_gap, (click_id IS NULL)::VARCHAR AS missing_click_id,
               (user_id IS NULL)::VARCHAR AS missing_user_id, status, first_order::VARCHAR AS first_order,
               account_size, trading_platform, created_at::DATE::VARCHAR AS order_date
        FROM checkouts)
    ON COLUMNS(* EXCLUDE (is_gap)) INTO NAME dimension VALUE category)
SELECT dimension, is_gap, category, ifnull(n, 0) AS order_rows, side_rows, category_rows, all_rows
FROM (SELECT dimension, is_gap, count(*) AS side_rows FROM observations GROUP BY ALL)
JOIN (SELECT dimension, category, count(*) AS category_rows FROM observations GROUP BY ALL) USING (dimension)
JOIN (SELECT dimension, count(*) AS all_rows FROM observations GROUP BY ALL) USING (dimension)
LEFT JOIN (SELECT *, count(*) AS n FROM observations GROUP BY ALL) USING (dimension, is_gap, category)
