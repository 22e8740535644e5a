SELECT count(DISTINCT click_id) AS order_click_ids,
       (SELECT count(DISTINCT click_id_from_url) FROM web_sessions) AS landing_click_ids,
       count(DISTINCT click_id) FILTER (click_id IN (SELECT click_id_from_url FROM web_sessions))
           AS shared_click_ids
FROM checkouts
