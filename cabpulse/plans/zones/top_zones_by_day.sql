SELECT day_start, (row_number() OVER (PARTITION BY day_start ORDER BY n DESC, c.location_id))::INTEGER AS zone_rank,
    c.location_id, zone_name, n AS trip_count, n / sum(n) OVER (PARTITION BY day_start) AS share
FROM (SELECT day_start, location_id, count(*) AS n FROM zone_pickups GROUP BY 1, 2) AS c
LEFT JOIN zones ON zones.location_id = c.location_id
QUALIFY zone_rank <= 10
