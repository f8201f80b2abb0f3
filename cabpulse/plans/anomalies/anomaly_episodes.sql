WITH cells AS (
    SELECT location_id, hour_start, count(pickup_time) AS x
    FROM (SELECT DISTINCT location_id FROM zone_pickups)
    CROSS JOIN (
        SELECT day_start + to_hours(unnest(range(24))) AS hour_start FROM (SELECT DISTINCT day_start FROM zone_pickups)
    )
    LEFT JOIN zone_pickups USING (location_id, hour_start)
    GROUP BY 1, 2
),
scored AS (
    SELECT *, avg(x) OVER w AS m, round((x - avg(x) OVER w) / nullif(stddev_pop(x) OVER w, 0), 10) AS score
    FROM cells
    WINDOW w AS (PARTITION BY location_id, dayname(hour_start), hour(hour_start))
),
runs AS (
    SELECT *, if(score > 0, 'HIGH', 'LOW') AS anomaly_type,
        hour_start - to_hours(row_number() OVER (PARTITION BY location_id, score > 0 ORDER BY hour_start)) AS run
    FROM scored
    WHERE abs(score) > 1.5
)
SELECT location_id, min(hour_start) AS episode_start, max(hour_start) + INTERVAL 1 HOUR AS episode_end, anomaly_type,
    count(*) AS hours, sum(x)::BIGINT AS trip_count, sum(m) AS expected_trips
FROM runs
GROUP BY location_id, anomaly_type, run
HAVING count(*) >= 3
