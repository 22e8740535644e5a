-- uses: conversion_matches
SELECT order_id, attribution_status, attribution_method, affiliate_session_id, affiliate_user_id
FROM conversion_matches
WHERE attribution_method IS NOT NULL
