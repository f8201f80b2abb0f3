SELECT 'hourly-counts' AS topic, strftime(hour_start, '%Y-%m-%d %H:%M:%S') AS msg_key,
    json_object(
        'hour_start', strftime(hour_start, '%Y-%m-%dT%H:%M:%S.000Z'),
        'trip_count', trip_count,
        'first_trip_time', strftime(first_trip_time, '%Y-%m-%dT%H:%M:%S.000Z'),
        'last_trip_time', strftime(last_trip_time, '%Y-%m-%dT%H:%M:%S.000Z')
    )::VARCHAR AS msg_value
FROM file_hours
UNION ALL
SELECT 'daily-counts', strftime(day_start, '%Y-%m-%d %H:%M:%S'),
    json_object(
        'day_start', strftime(day_start, '%Y-%m-%dT%H:%M:%S.000Z'),
        'daily_trip_count', daily_trip_count,
        'hours_with_data', hours_with_data,
        'first_trip_of_day', strftime(first_trip_of_day, '%Y-%m-%dT%H:%M:%S.000Z'),
        'last_trip_of_day', strftime(last_trip_of_day, '%Y-%m-%dT%H:%M:%S.000Z')
    )::VARCHAR
FROM file_days
