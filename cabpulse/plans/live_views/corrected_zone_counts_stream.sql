SELECT date_trunc('hour', event_time) AS hour_start, location_id, count(*) AS trip_count,
    min(event_time) AS first_trip_time, max(event_time) AS last_trip_time
FROM starts
WHERE location_id IS NOT NULL
GROUP BY 1, 2
