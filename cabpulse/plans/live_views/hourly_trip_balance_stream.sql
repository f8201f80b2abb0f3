SELECT
    date_trunc('hour', event_time) AS hour_start,
    count(*) FILTER (event_type = 'pickup') AS started, count(*) FILTER (event_type = 'dropoff') AS ended,
    started - ended AS change_under_way
FROM trip_messages
GROUP BY 1
HAVING hour_start + INTERVAL 3610 SECOND <= (SELECT max(event_time) FROM starts)
    AND hour_start + INTERVAL 3610 SECOND <= (SELECT max(event_time) FROM ends)
