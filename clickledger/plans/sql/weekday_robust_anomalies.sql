WITH booked AS (
    SELECT firm_id, commission_date, sum(commission_amount)::DECIMAL(30, 5) AS amount
    FROM ledger
    WHERE firm_id IS NOT NULL AND commission_date IS NOT NULL AND commission_amount IS NOT NULL
    GROUP BY ALL),
history AS (
    SELECT d.*, h.amount AS past, median(h.amount) OVER (PARTITION BY d.firm_id, d.commission_date) AS middle
    FROM booked d
    JOIN booked h
      ON h.firm_id = d.firm_id AND d.commission_date - h.commission_date IN (7, 14, 21, 28, 35, 42, 49, 56)),
spreads AS (
    SELECT firm_id, commission_date, amount, middle, count(*) AS days, median(abs(past - middle)) AS spread
    FROM history
    GROUP BY firm_id, commission_date, amount, middle)
SELECT firm_id, commission_date, amount::DECIMAL(28, 3) AS commission_today, days::INTEGER AS history_days,
       middle::DOUBLE AS baseline, spread::DOUBLE AS deviation, (amount - middle) / nullif(spread, 0) AS score
FROM spreads
WHERE days >= 4 AND abs(amount - middle) > 5 * spread AND 5 * abs(amount - middle) > 2 * abs(middle)
