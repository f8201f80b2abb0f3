SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, location_id, count(*) AS trip_count
FROM (
    SELECT location_id, make_timestamp((seconds // 900 - unnest(range(4))) * 900 * 1000000) AS window_start FROM starts
)
WHERE location_id IS NOT NULL
    AND window_start + INTERVAL 3610 SECOND <= (SELECT max(event_time) FROM starts WHERE location_id IS NOT NULL)
GROUP BY window_start, location_id
