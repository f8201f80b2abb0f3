SELECT hour_start, trip_count,
    (sum(trip_count) OVER (PARTITION BY hour_start::DATE ORDER BY hour_start))::BIGINT AS day_running_total,
    (sum(trip_count) OVER (ORDER BY hour_start))::BIGINT AS running_total
FROM file_hours
