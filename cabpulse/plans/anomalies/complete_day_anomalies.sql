SELECT *, abs(daily_trip_count - expected) / nullif(stddev, 0) AS z_score,
    CASE WHEN round(z_score, 10) > 1.5 THEN if(daily_trip_count > expected, 'HIGH', 'LOW') ELSE 'NORMAL' END AS status
FROM (
    SELECT day_start, daily_trip_count, hours_with_data,
        avg(daily_trip_count) OVER w AS expected, stddev_pop(daily_trip_count) OVER w AS stddev
    FROM file_days
    WHERE hours_with_data >= 12
    WINDOW w AS (PARTITION BY day_of_week)
)
UNION ALL
SELECT day_start, daily_trip_count, hours_with_data, NULL, NULL, NULL, 'INCOMPLETE'
FROM file_days
WHERE hours_with_data < 12
