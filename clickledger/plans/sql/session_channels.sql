-- uses: staged_sessions
SELECT session_id AS web_session_id, visitor_id, session_date, session_start_at, channel, gclid, fbclid,
       COLUMNS('^utm_'), country_code, session_entry_pathname, COLUMNS('^has_'), events_in_session,
       1 = row_number() OVER (
           PARTITION BY session_id
           ORDER BY session_start_at DESC NULLS LAST, loaded_at DESC, visitor_id, session_date,
                    session_duration_seconds, events_in_session, click_id_from_url, gclid, fbclid,
                    utm_source, utm_medium, utm_campaign, utm_content, country_code,
                    session_entry_pathname, has_checkout_started, has_conversion) AS is_current
FROM staged_sessions
