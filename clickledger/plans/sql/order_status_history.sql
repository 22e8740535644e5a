WITH states AS (
    SELECT DISTINCT ON (c.id, known_at) c.id AS order_id, known_at, status, referral_bonus
    FROM (SELECT DISTINCT id, loaded_at AS known_at FROM checkouts) loads
    JOIN checkouts c ON c.id = loads.id AND c.loaded_at <= known_at
    ORDER BY c.id, known_at, created_at DESC NULLS LAST, loaded_at DESC, click_id, affiliate_session_id,
             user_id, firm_id, status, order_price, referral_bonus),
changes AS (
    SELECT *
    FROM states
    QUALIFY (status, referral_bonus) IS DISTINCT FROM
            lag((status, referral_bonus)) OVER (PARTITION BY order_id ORDER BY known_at))
SELECT order_id, (row_number() OVER history)::INTEGER AS version, status, referral_bonus,
       known_at AS valid_from, lead(known_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY order_id ORDER BY known_at)
