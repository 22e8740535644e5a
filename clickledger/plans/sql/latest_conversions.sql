-- uses: current_orders
SELECT * EXCLUDE (affiliate_user_id, account_size, loaded_at, is_active_conversion),
       affiliate_user_id, is_active_conversion
FROM current_orders
