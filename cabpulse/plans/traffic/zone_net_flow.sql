SELECT *, dropoffs - pickups AS net_flow,
    (sum(dropoffs - pickups) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT
        AS day_balance
FROM (
    SELECT location_id, date_trunc('hour', event_time) AS hour_start,
        count(*) FILTER (event_type = 'pickup') AS pickups, count(*) FILTER (event_type = 'dropoff') AS dropoffs
    FROM file_events
    WHERE event_time IS NOT NULL AND location_id IS NOT NULL
    GROUP BY 1, 2
)
