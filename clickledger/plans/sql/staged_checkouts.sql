SELECT id AS order_id, created_at, click_id, affiliate_session_id, user_id AS affiliate_user_id, firm_id,
       status, order_price, referral_bonus, coupon_used, trading_platform, first_order, account_size,
       loaded_at, status IS NOT DISTINCT FROM 'active' AS is_active_conversion
FROM checkouts
