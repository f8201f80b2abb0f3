SELECT *, (sum(trip_count) OVER (PARTITION BY level ORDER BY period_start))::BIGINT AS running_total
FROM (
    SELECT 'hour' AS level, hour_start AS period_start, trip_count FROM closed_file_hours
    UNION ALL SELECT 'day', day_start, daily_trip_count FROM closed_file_days
)
