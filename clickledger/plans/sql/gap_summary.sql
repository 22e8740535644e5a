SELECT count(*) AS order_rows, count(*) - count(affiliate_session_id) AS gap_rows,
       gap_rows / nullif(order_rows, 0) AS gap_rate,
       ifnull(sum(referral_bonus) FILTER (affiliate_session_id IS NULL), 0)::DECIMAL(28, 3) AS gap_commission,
       ifnull(sum(referral_bonus), 0)::DECIMAL(28, 3) AS total_commission,
       gap_commission / nullif(total_commission, 0) AS gap_share
FROM checkouts
