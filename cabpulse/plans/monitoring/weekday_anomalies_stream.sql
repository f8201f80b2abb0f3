SELECT
    msg_offset, day_start, day_of_week, daily_trip_count, history, expected, stddev, z_score,
    100 * (daily_trip_count - expected) / nullif(expected, 0) AS percent_diff, anomaly_type
FROM arrival_alerts
