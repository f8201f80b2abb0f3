SELECT
    event_time::DATE::TIMESTAMP AS day_start, count(*) AS daily_trip_count,
    count(DISTINCT hour(event_time)) AS hours_with_data,
    min(event_time) AS first_trip_of_day, max(event_time) AS last_trip_of_day
FROM starts
GROUP BY 1
HAVING day_start + INTERVAL 86410 SECOND <= (SELECT max(event_time) FROM starts)
