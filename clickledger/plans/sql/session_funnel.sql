-- uses: current_sessions
SELECT date_trunc('week', session_date)::DATE AS week_start, channel, upper(country_code) AS country_code,
       count(*) AS sessions, count(DISTINCT visitor_id) AS visitors,
       count(*) FILTER (has_checkout_started) AS checkouts_started,
       count(*) FILTER (has_checkout_started AND has_conversion) AS converted,
       checkouts_started / sessions AS checkout_rate, converted / nullif(checkouts_started, 0) AS completion_rate
FROM current_sessions
GROUP BY week_start, channel, upper(country_code)
