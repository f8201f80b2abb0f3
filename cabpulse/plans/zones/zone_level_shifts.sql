WITH series AS (
    SELECT location_id, day_start, count(*) OVER earlier AS j, count(*) OVER later AS k,
        sum(x) OVER earlier AS sum_before, sum(x) OVER later AS sum_after
    FROM every_zone_day
    WHERE day_start IN (SELECT day_start FROM zone_pickups GROUP BY 1 HAVING count(DISTINCT hour_start) >= 12)
    WINDOW earlier AS (PARTITION BY location_id ORDER BY day_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY location_id ORDER BY day_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT location_id, day_start AS shift_day, sum_before / j AS mean_before, sum_after / k AS mean_after,
    pow(j * sum_after - k * sum_before, 2) / (j * k * (j + k)) AS strength
FROM series
WHERE j >= 14 AND k >= 14 AND sum_before + sum_after > 0
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY strength DESC, day_start) = 1
