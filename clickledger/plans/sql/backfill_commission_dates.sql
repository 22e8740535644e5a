SELECT * EXCLUDE (loaded_at),
       ifnull(commission_date BETWEEN DATE '2025-05-12' AND DATE '2025-05-31', false) AS reloaded
FROM ledger
WHERE reloaded OR loaded_at < DATE '2025-05-15'
