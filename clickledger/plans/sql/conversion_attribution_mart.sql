-- uses: conversion_matches
SELECT order_id, conversion_at, firm_id, (SELECT name FROM firms WHERE id = firm_id) AS firm_name,
       * EXCLUDE (order_id, conversion_at, firm_id)
FROM conversion_matches
