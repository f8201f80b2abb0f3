SELECT
    msg_offset, day_start, daily_trip_count, expected, anomaly_type, z_score AS batched_z_score,
    abs(daily_trip_count - expected) / exact_stddev AS exact_z_score, round(exact_z_score, 10) > 1.5 AS confirmed
FROM arrival_alerts
