SELECT
    event_time::DATE AS event_date, event_type, count(*) AS events, count(DISTINCT trip_id) AS distinct_trips,
    count(location_id) AS events_with_zone, min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM trip_messages
WHERE event_time IS NOT NULL
GROUP BY 1, 2
