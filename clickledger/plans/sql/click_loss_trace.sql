-- uses: log_payloads
WITH entries AS (
    SELECT trace_id, logged_at, stage,
           string_split(array_to_string(string_split(split_part(body, '#', 1), '?')[2:], '?'), '&') AS pieces,
           CASE WHEN stage IN ('landing', 'handoff') AND body IS NOT NULL
                    THEN ifnull([p FOR p IN pieces IF starts_with(p, 'click_id=')][1] <> 'click_id=', false)
                WHEN payload IS NOT NULL
                    THEN ifnull(json_type(payload, 'click_id') = 'VARCHAR' AND (payload ->> 'click_id') <> '', false)
           END AS has_click
    FROM log_payloads)
SELECT trace_id, min(logged_at) AS started_at,
       bool_or(has_click) FILTER (stage = 'landing') AS landing_has_click,
       bool_or(has_click) FILTER (stage = 'persist') AS persist_has_click,
       bool_or(has_click) FILTER (stage = 'handoff') AS handoff_has_click,
       bool_or(has_click) FILTER (stage = 'postback') AS postback_has_click,
       CASE false WHEN landing_has_click THEN 'landing' WHEN persist_has_click THEN 'persist'
                  WHEN handoff_has_click THEN 'handoff' WHEN postback_has_click THEN 'postback' END AS lost_at
FROM entries
WHERE trace_id IN (SELECT trace_id FROM tracking_log WHERE stage = 'postback')
GROUP BY trace_id
