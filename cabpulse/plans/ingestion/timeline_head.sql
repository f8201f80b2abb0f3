SELECT
    (row_number() OVER (ORDER BY e.event_time, event_type, location_id NULLS FIRST))::INTEGER AS position,
    epoch(e.event_time)::BIGINT AS event_time, event_type, location_id
FROM file_events AS e
WHERE e.event_time IS NOT NULL
ORDER BY 1
LIMIT 100
