WITH weekly AS (
    SELECT location_id, date_trunc('week', day_start)::TIMESTAMP AS week_start, sum(x)::BIGINT AS trip_count
    FROM every_zone_day
    GROUP BY 1, 2
)
SELECT w.*, coalesce(p.trip_count, 0) AS previous_count,
    100 * (w.trip_count - p.trip_count) / nullif(p.trip_count, 0) AS percent_change
FROM weekly AS w
LEFT JOIN weekly AS p ON p.location_id = w.location_id AND p.week_start = w.week_start - INTERVAL 7 DAY
