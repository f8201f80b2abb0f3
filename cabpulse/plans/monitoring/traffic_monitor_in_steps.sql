SELECT day_start, daily_trip_count, hours_with_data,
    (sum(daily_trip_count) OVER (ORDER BY day_start))::BIGINT AS running_total, 0::BIGINT AS lost_trips
FROM closed_file_days
