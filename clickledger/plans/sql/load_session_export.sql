WITH cells AS (SELECT row_id, nullif(trim(COLUMNS(* EXCLUDE (row_id)), ' '), '') FROM session_export),
timed AS (
    SELECT *,
           regexp_extract(
               session_start_at,
               '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
               || '(?:Z|([+-])(\d\d):([0-5]\d))?$', ['clock', 'sign', 'hours', 'minutes']) AS parts,
           TRY_CAST(parts['clock'] AS TIMESTAMP) AS clock,
           ifnull(60 * TRY_CAST(parts['hours'] AS INTEGER) + TRY_CAST(parts['minutes'] AS INTEGER), 0) AS shift
    FROM cells)
SELECT * EXCLUDE (parts, clock, shift) REPLACE (
    TRY_CAST(session_date AS DATE) AS session_date,
    clock + to_minutes(if(parts['sign'] = '-', shift, -shift)) AS session_start_at,
    TRY_CAST(session_duration_seconds AS BIGINT) AS session_duration_seconds,
    TRY_CAST(events_in_session AS BIGINT) AS events_in_session,
    lower(has_checkout_started) = 'true' AS has_checkout_started,
    lower(has_conversion) = 'true' AS has_conversion) RENAME (visitor_id AS distinct_id)
FROM timed t
WHERE session_id IS NOT NULL
  AND (t.session_date IS NULL OR regexp_full_match(t.session_date, '\d{4}-\d\d-\d\d')
       AND TRY_CAST(t.session_date AS DATE) >= DATE '0001-01-01')
  AND (t.session_start_at IS NULL OR clock >= DATE '0001-01-01' AND shift <= 14 * 60)
  AND regexp_full_match(ifnull(t.session_duration_seconds, '0'), '\d{1,18}')
  AND regexp_full_match(ifnull(t.events_in_session, '0'), '\d{1,18}')
  AND lower(ifnull(t.has_checkout_started, 'true')) IN ('true', 'false')
  AND lower(ifnull(t.has_conversion, 'true')) IN ('true', 'false')
