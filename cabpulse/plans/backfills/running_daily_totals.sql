SELECT day_start, daily_trip_count, (sum(daily_trip_count) OVER (ORDER BY day_start))::BIGINT AS running_total
FROM file_days
