SELECT location_id, hour(event_time)::INTEGER AS hour_of_day, count(*) AS dropoffs,
    count(*) FILTER (wait <= 3600) AS matched, avg(wait) FILTER (wait <= 3600) AS mean_wait_seconds
FROM (
    SELECT d.location_id, d.event_time, date_diff('second', d.event_time, p.pickup_time) AS wait
    FROM (
        SELECT * FROM file_events WHERE event_type = 'dropoff' AND event_time IS NOT NULL AND location_id IS NOT NULL
    ) AS d
    ASOF LEFT JOIN zone_pickups AS p ON p.location_id = d.location_id AND d.event_time < p.pickup_time
)
GROUP BY 1, 2
