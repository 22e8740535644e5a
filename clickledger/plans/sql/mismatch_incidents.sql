-- uses: commission_reconciliation
WITH days AS (
    SELECT firm_id, commission_date, sum(abs(variance)) FILTER (reconciliation_status = 'mismatch') AS off_by
    FROM commission_reconciliation
    WHERE firm_id IS NOT NULL AND commission_date IS NOT NULL
    GROUP BY firm_id, commission_date),
bad_days AS (
    SELECT *, (SELECT min(g.commission_date) FROM days g
               WHERE g.firm_id = b.firm_id AND g.commission_date > b.commission_date AND g.off_by IS NULL)
                  AS resolved_on
    FROM days b
    WHERE off_by IS NOT NULL)
SELECT firm_id, min(commission_date) AS first_date, max(commission_date) AS last_date, count(*) AS bad_days,
       sum(off_by)::DECIMAL(28, 3) AS absolute_variance, resolved_on
FROM bad_days
GROUP BY firm_id, resolved_on
