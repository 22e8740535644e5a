SELECT * RENAME (distinct_id AS visitor_id),
       if(gclid IS NOT NULL, 'google', if(fbclid IS NOT NULL, 'meta', lower(utm_source))) AS channel
FROM web_sessions
