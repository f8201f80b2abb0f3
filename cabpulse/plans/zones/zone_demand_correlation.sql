WITH cells AS (SELECT location_id, hour_start, count(*) AS x FROM zone_pickups GROUP BY 1, 2),
series AS (
    SELECT location_id, (SELECT count(DISTINCT hour_start) FROM cells) AS n, sum(x) AS total, sum(x * x) AS squares
    FROM cells
    GROUP BY 1
),
together AS (
    SELECT a.location_id AS zone_a, b.location_id AS zone_b, sum(a.x * b.x) AS products, count(*) AS hours
    FROM cells AS a
    JOIN cells AS b ON a.hour_start = b.hour_start AND a.location_id < b.location_id
    GROUP BY 1, 2
)
SELECT a.location_id AS location_a, b.location_id AS location_b,
    (a.n * coalesce(products, 0) - a.total * b.total)
        / nullif(sqrt(a.n * a.squares - a.total * a.total) * sqrt(b.n * b.squares - b.total * b.total), 0)
        AS correlation,
    coalesce(hours, 0) AS shared_hours
FROM series AS a
JOIN series AS b ON a.location_id < b.location_id
LEFT JOIN together ON zone_a = a.location_id AND zone_b = b.location_id
