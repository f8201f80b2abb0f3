SELECT day_start, day_of_week, daily_trip_count, history, expected, stddev, z_score,
    100 * (daily_trip_count - expected) / expected AS percent_diff, anomaly_type IS NOT NULL AS is_anomaly, anomaly_type
FROM scored_days
