SELECT
    hour_start::DATE::TIMESTAMP AS day_start, sum(trip_count)::BIGINT AS daily_trip_count, count(*) AS hours_with_data,
    min(first_trip_time) AS first_trip_of_day, max(last_trip_time) AS last_trip_of_day
FROM closed_live_hours
GROUP BY 1
HAVING day_start + INTERVAL 25 HOUR <= (SELECT max(hour_start) FROM closed_live_hours)
