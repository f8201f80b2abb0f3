WITH days AS (
    SELECT day_start, daily_trip_count FROM file_days WHERE day_start < '2023-10-01'
    UNION ALL
    SELECT hour_start::DATE::TIMESTAMP AS day_start, sum(trip_count)::BIGINT
    FROM closed_live_hours
    WHERE hour_start >= '2023-10-01'
    GROUP BY 1
    HAVING day_start + INTERVAL 25 HOUR <= (SELECT max(hour_start) FROM closed_live_hours)
)
SELECT *, abs(daily_trip_count - expected) / nullif(stddev, 0) AS z_score,
    CASE WHEN round(z_score, 10) > 1.5 THEN if(daily_trip_count > expected, 'HIGH', 'LOW') END AS anomaly_type
FROM (
    SELECT *, count(*) OVER w AS history, avg(daily_trip_count) OVER w AS expected,
        stddev_pop(daily_trip_count) OVER w AS stddev
    FROM days
    WINDOW w AS (PARTITION BY dayname(day_start) ORDER BY day_start)
)
WHERE day_start >= '2023-10-01'
