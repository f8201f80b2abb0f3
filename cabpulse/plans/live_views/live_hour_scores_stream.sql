SELECT *, abs(trip_count - expected) / nullif(stddev, 0) AS z_score,
    CASE WHEN round(z_score, 10) > 1.5 THEN if(trip_count > expected, 'HIGH', 'LOW') END AS anomaly_type
FROM (
    SELECT h.hour_start, h.trip_count, avg(b.trip_count) AS expected, stddev_pop(b.trip_count) AS stddev
    FROM closed_live_hours AS h
    LEFT JOIN every_file_hour AS b
        ON dayname(b.hour_start) = dayname(h.hour_start) AND hour(b.hour_start) = hour(h.hour_start)
    GROUP BY 1, 2
)
