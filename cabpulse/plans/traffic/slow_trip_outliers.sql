SELECT pickup_time, pulocationid, dolocationid, duration_seconds, route_median AS route_median_seconds
FROM rides
WHERE duration_seconds > 3 * route_median
