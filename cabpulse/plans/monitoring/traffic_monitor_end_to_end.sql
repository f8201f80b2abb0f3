SELECT *, abs(daily_trip_count - expected) / nullif(stddev, 0) AS z_score,
    CASE WHEN round(z_score, 10) > 1.5 THEN if(daily_trip_count > expected, 'HIGH', 'LOW') END AS anomaly_type
FROM (
    SELECT day_start, day_of_week, daily_trip_count, hours_with_data, count(*) OVER w AS history,
        avg(daily_trip_count) OVER w AS expected, stddev_pop(daily_trip_count) OVER w AS stddev
    FROM closed_file_days
    WINDOW w AS (PARTITION BY day_of_week)
)
