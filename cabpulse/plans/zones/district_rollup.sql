SELECT ['district_weekday', 'district', 'weekday', 'total'][grouping(area, weekday) + 1] AS level,
    coalesce(area, 'ALL') AS district, coalesce(weekday, 'ALL') AS day_of_week, count(*) AS trip_count,
    count(DISTINCT location_id) AS active_zones, count(DISTINCT day_start) AS active_days
FROM (
    SELECT coalesce(district, 'Unknown') AS area, dayname(day_start) AS weekday, location_id, day_start
    FROM pickups
    LEFT JOIN zones USING (location_id)
)
GROUP BY CUBE (area, weekday)
HAVING count(*) > 0
