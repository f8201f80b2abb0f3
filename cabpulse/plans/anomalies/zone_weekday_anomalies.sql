SELECT location_id, day_start, x AS daily_trip_count, history, expected, stddev,
    abs(x - expected) / stddev AS z_score, if(score > 0, 'HIGH', 'LOW') AS anomaly_type
FROM scored_zone_days
WHERE abs(score) > 1.5
