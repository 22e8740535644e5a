SELECT id AS order_id, created_at::DATE AS order_date, click_id, affiliate_session_id,
       user_id AS affiliate_user_id, status, referral_bonus, first_order, account_size
FROM checkouts
WHERE affiliate_session_id IS NULL
