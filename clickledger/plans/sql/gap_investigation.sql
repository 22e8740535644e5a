-- uses: click_id_overlap
WITH counts(metric, observed, expected) AS (
    SELECT 'order_rows', count(*), 100::BIGINT FROM checkouts
    UNION ALL SELECT 'session_rows', count(*), 200 FROM web_sessions
    UNION ALL SELECT 'missing_affiliate_session', count(*), NULL FROM checkouts WHERE affiliate_session_id IS NULL
    UNION ALL SELECT 'missing_click_id', count(*), NULL FROM checkouts WHERE click_id IS NULL
    UNION ALL SELECT 'converting_sessions', count(*), NULL FROM web_sessions WHERE has_conversion
    UNION ALL SELECT 'shared_click_ids', shared_click_ids, 0 FROM click_id_overlap
    UNION ALL SELECT 'repeated_order_ids', count(*), 0
              FROM (SELECT id FROM checkouts GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'repeated_session_ids', count(*), 0
              FROM (SELECT session_id FROM web_sessions GROUP BY session_id HAVING count(*) > 1))
SELECT *, observed = expected AS passed FROM counts
