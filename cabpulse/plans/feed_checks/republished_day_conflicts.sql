SELECT day_start, count(*) AS messages, min(daily_trip_count) AS min_count, max(daily_trip_count) AS max_count,
    max_count - min_count AS disputed_trips, arg_max(daily_trip_count, msg_offset) AS latest_count
FROM published_days
GROUP BY 1
HAVING count(DISTINCT daily_trip_count) > 1
