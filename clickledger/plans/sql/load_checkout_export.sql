WITH cells AS (SELECT row_id, nullif(trim(COLUMNS(* EXCLUDE (row_id)), ' '), '') FROM checkout_export)
SELECT row_id, order_id AS id, TRY_CAST(created_date AS TIMESTAMP) AS created_at, click_id,
       affiliate_session_id, affiliate_user_id AS user_id, firm_id, status,
       TRY_CAST(order_price_gbp AS DECIMAL(18, 3)) AS order_price,
       TRY_CAST(referral_bonus_gbp AS DECIMAL(18, 3)) AS referral_bonus,
       coupon_used, trading_platform, lower(first_order) = 'true' AS first_order, account_size
FROM cells
WHERE order_id IS NOT NULL
  AND (created_date IS NULL OR created_at >= DATE '0001-01-01'
       AND regexp_full_match(created_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'))
  AND regexp_full_match(ifnull(order_price_gbp, '0'), '-?\d{1,14}(\.\d+)?')
  AND regexp_full_match(ifnull(referral_bonus_gbp, '0'), '-?\d{1,14}(\.\d+)?')
  AND lower(ifnull(cells.first_order, 'true')) IN ('true', 'false')
