WITH RECURSIVE sightings AS (
    SELECT visitor_id, 'web' AS kind, web_session_id AS shared FROM touches WHERE visitor_id <> ''
    UNION SELECT visitor_id, 'affiliate', affiliate_session_id FROM touches WHERE visitor_id <> ''
    UNION SELECT visitor_id, 'user', user_id FROM user_links WHERE visitor_id <> ''),
links AS (
    SELECT DISTINCT a.visitor_id AS here, b.visitor_id AS there
    FROM sightings a JOIN sightings b USING (kind, shared)
    WHERE shared <> ''),
reach(origin, visitor_id) AS (
    SELECT visitor_id, visitor_id FROM sightings
    UNION
    SELECT origin, there FROM reach JOIN links ON here = visitor_id WHERE origin < there)
SELECT visitor_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach
GROUP BY visitor_id
