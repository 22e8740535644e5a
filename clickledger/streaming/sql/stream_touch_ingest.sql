SELECT DISTINCT *, event_at::DATE AS event_date, loaded_at > event_at + INTERVAL 24 HOUR AS is_late
FROM touches
WHERE event_at IS NOT NULL
