WITH marked AS (
    SELECT *, coalesce(seconds - lag(seconds) OVER (PARTITION BY location_id ORDER BY seconds) > 900, true) AS opens
    FROM starts
    WHERE location_id IS NOT NULL
)
SELECT location_id, min(event_time) AS first_trip_time, max(event_time) AS last_trip_time, count(*) AS trip_count
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY location_id ORDER BY seconds) AS spell FROM marked)
GROUP BY location_id, spell
HAVING max(seconds) + 910 <= (SELECT max(seconds) FROM marked)
