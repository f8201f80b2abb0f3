WITH RECURSIVE passes AS (
    SELECT location_id, day_of_week, count(*) AS days, 0 AS rounds, list(x) AS kept
    FROM every_zone_day
    GROUP BY 1, 2
    UNION ALL
    SELECT location_id, day_of_week, days, rounds + 1, remaining
    FROM (
        SELECT *, [x FOR x IN kept IF abs(x - list_avg(kept)) <= 2.5 * list_stddev_pop(kept) + 1e-10] AS remaining
        FROM passes
    )
    WHERE len(remaining) < len(kept)
)
SELECT location_id, day_of_week, len(kept) AS days_kept, days - len(kept) AS days_removed, rounds,
    list_avg(kept) AS expected, list_stddev_pop(kept) AS stddev
FROM passes
QUALIFY row_number() OVER (PARTITION BY location_id, day_of_week ORDER BY rounds DESC) = 1
