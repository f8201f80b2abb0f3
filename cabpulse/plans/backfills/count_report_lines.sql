SELECT 'hourly' AS report, hour_start AS period_start,
    format('HOURLY_COUNT: Hour {}.0 to {}.0 - {} trips started',
        hour_start, hour_start + INTERVAL 1 HOUR, trip_count) AS line
FROM file_hours
UNION ALL
SELECT 'daily', day_start,
    format('DAILY_COUNT: Day {}.0 to {}.0 - {} trips started ({} hours with data)',
        day_start, day_start + INTERVAL 24 HOUR, daily_trip_count, hours_with_data)
FROM file_days
