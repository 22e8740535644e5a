-- uses: gap_cells
SELECT dimension, ifnull(max(all_rows), 0) AS order_rows, count(DISTINCT category) AS categories,
       if(categories > 1 AND count(DISTINCT is_gap) = 2, sum((c.order_rows - expected) ** 2 / expected), NULL)
           AS chi_square,
       sqrt(chi_square / max(all_rows)) AS cramers_v
FROM unnest(['missing_click_id', 'missing_user_id', 'status', 'first_order', 'account_size',
             'trading_platform', 'order_date']) dimensions(dimension)
LEFT JOIN (SELECT *, side_rows * category_rows / all_rows AS expected FROM gap_cells) c USING (dimension)
GROUP BY dimension
