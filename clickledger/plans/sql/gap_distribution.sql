-- uses: gap_cells
SELECT dimension, is_gap, category, order_rows, round_even(1000 * order_rows / side_rows, 0) / 10 AS pct
FROM gap_cells
WHERE dimension IN ('status', 'first_order', 'account_size')
