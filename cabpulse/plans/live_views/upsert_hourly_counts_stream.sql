SELECT hour_start, trip_count, first_trip_time, last_trip_time, msg_offset,
    count(*) OVER (PARTITION BY hour_start) AS versions
FROM published_hours
WHERE trip_count IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY msg_offset DESC) = 1
