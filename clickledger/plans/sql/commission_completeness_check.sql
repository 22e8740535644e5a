-- uses: latest_conversions
SELECT created_at::DATE AS commission_date, firm_id,
       ifnull(sum(referral_bonus), 0)::DECIMAL(28, 3) AS order_commission,
       'commission_completeness' AS check_name, TIMESTAMP '2025-06-01 06:00:00' AS check_run_at,
       'P1' AS severity, count(*)::DOUBLE AS observed_value, 0::DOUBLE AS threshold, 'FAIL' AS status,
       concat('Firm: ', firm_id, ', date: ', created_at::DATE, ', unbooked commission: ', order_commission)
           AS details
FROM latest_conversions o
WHERE firm_id IS NOT NULL AND created_at IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ledger l
                  WHERE l.firm_id = o.firm_id AND l.commission_date = o.created_at::DATE
                    AND l.commission_amount IS NOT NULL)
GROUP BY created_at::DATE, firm_id
