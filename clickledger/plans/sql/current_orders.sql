-- uses: staged_checkouts
SELECT DISTINCT ON (order_id) *
FROM staged_checkouts
ORDER BY order_id, created_at DESC NULLS LAST, loaded_at DESC, click_id, affiliate_session_id,
         affiliate_user_id, firm_id, status, order_price, referral_bonus, coupon_used, trading_platform,
         first_order, account_size
