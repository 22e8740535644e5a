-- uses: latest_conversions
WITH months AS (
    SELECT firm_id, date_trunc('month', created_at)::DATE AS month_start, name AS firm_name, count(*) AS orders,
           ifnull(sum(referral_bonus), 0)::DECIMAL(28, 3) AS gross_commission,
           ifnull(sum(referral_bonus) FILTER (status IN ('refunded', 'denied')), 0)::DECIMAL(28, 3)
               AS reversed_commission,
           (gross_commission - reversed_commission)::DECIMAL(28, 3) AS net_commission
    FROM latest_conversions LEFT JOIN firms ON id = firm_id
    WHERE firm_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY firm_id, month_start, name)
SELECT *,
       (SELECT p.net_commission FROM months p
        WHERE p.firm_id = m.firm_id AND p.month_start + INTERVAL 1 MONTH = m.month_start) AS previous_net,
       1 + (SELECT count(*) FROM months r
            WHERE r.month_start = m.month_start AND r.net_commission > m.net_commission) AS net_rank
FROM months m
