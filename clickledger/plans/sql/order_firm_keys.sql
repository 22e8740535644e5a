SELECT DISTINCT firm_id, EXISTS (SELECT 1 FROM firms WHERE firms.id = firm_id) AS in_master FROM checkouts
