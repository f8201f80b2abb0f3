WITH city AS (
    SELECT day_start, round((total - avg(total) OVER w) / nullif(stddev_pop(total) OVER w, 0), 10) AS city_score
    FROM (SELECT day_start, count(*) AS total FROM zone_pickups GROUP BY 1)
    WINDOW w AS (PARTITION BY dayname(day_start))
)
SELECT day_start,
    (row_number() OVER (
        PARTITION BY day_start ORDER BY sign(city_score) * round((x - expected) * history) DESC, location_id
    ))::INTEGER AS zone_rank,
    if(city_score > 0, 'HIGH', 'LOW') AS anomaly_type, location_id, x AS trip_count, expected, x - expected AS excess
FROM scored_zone_days
JOIN city USING (day_start)
WHERE abs(city_score) > 1.5
QUALIFY zone_rank <= 5
