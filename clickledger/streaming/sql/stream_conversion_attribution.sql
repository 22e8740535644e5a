-- uses: conversion_matches
SELECT order_id, conversion_at, conversion_status, commission_gbp, attribution_status, attribution_method,
       event_id, m.web_session_id, channel, utm_campaign
FROM conversion_matches m LEFT JOIN winning_touches USING (order_id)
