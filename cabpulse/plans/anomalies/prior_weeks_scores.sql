SELECT *, CASE WHEN history >= 2 THEN abs(daily_trip_count - expected) / nullif(stddev, 0) END AS z_score,
    CASE WHEN round(z_score, 10) > 1.5 THEN if(daily_trip_count > expected, 'HIGH', 'LOW') END AS anomaly_type
FROM (
    SELECT d.day_start, d.daily_trip_count, count(b.day_start) AS history,
        avg(b.daily_trip_count) AS expected, stddev_pop(b.daily_trip_count) AS stddev
    FROM file_days AS d
    LEFT JOIN file_days AS b
        ON b.day_of_week = d.day_of_week AND date_diff('day', b.day_start, d.day_start) BETWEEN 7 AND 56
    GROUP BY 1, 2
)
