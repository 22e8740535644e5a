-- uses: staged_checkouts
WITH versions AS (
    SELECT order_id, loaded_at, firm_id, date_trunc('month', created_at)::DATE AS month_start,
           ifnull(status IN ('refunded', 'denied'), false) AS is_reversed,
           if(is_reversed, 0, ifnull(referral_bonus, 0)) AS earned,
           row_number() OVER (
               PARTITION BY order_id
               ORDER BY created_at DESC NULLS LAST, loaded_at DESC, click_id, affiliate_session_id,
                        affiliate_user_id, firm_id, status, order_price, referral_bonus) AS precedence
    FROM staged_checkouts),
places AS (
    SELECT DISTINCT order_id, firm_id, month_start,
           (SELECT min(precedence) FROM versions known
            WHERE known.order_id = v.order_id AND known.loaded_at < v.month_start + INTERVAL 1 MONTH) AS closing
    FROM versions v
    WHERE firm_id IS NOT NULL AND month_start IS NOT NULL),
compared AS (
    SELECT p.firm_id, p.month_start,
           ifnull(was.firm_id = p.firm_id AND was.month_start = p.month_start, false) AS was_there,
           ifnull(now.firm_id = p.firm_id AND now.month_start = p.month_start, false) AS is_there,
           if(was_there, was.earned, 0) AS earned_then, if(is_there, now.earned, 0) AS earned_now,
           CASE WHEN p.closing IS NULL THEN 'late'
                WHEN was.is_reversed <> now.is_reversed THEN 'reversal'
                WHEN was_there <> is_there THEN 'moved'
                ELSE 'corrected' END AS cause
    FROM places p
    LEFT JOIN versions was ON was.order_id = p.order_id AND was.precedence = p.closing
    JOIN versions now ON now.order_id = p.order_id AND now.precedence = 1)
SELECT firm_id, month_start, sum(earned_then)::DECIMAL(28, 3) AS closed_commission,
       sum(if(cause = 'late', earned_now - earned_then, 0))::DECIMAL(28, 3) AS late_commission,
       sum(if(cause = 'reversal', earned_now - earned_then, 0))::DECIMAL(28, 3) AS reversal_commission,
       sum(if(cause = 'moved', earned_now - earned_then, 0))::DECIMAL(28, 3) AS moved_commission,
       sum(if(cause = 'corrected', earned_now - earned_then, 0))::DECIMAL(28, 3) AS corrected_commission,
       sum(earned_now)::DECIMAL(28, 3) AS current_commission
FROM compared
WHERE was_there OR is_there
GROUP BY firm_id, month_start
