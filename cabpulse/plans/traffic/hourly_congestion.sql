SELECT date_trunc('hour', pickup_time) AS hour_start, count(*) AS rides,
    quantile_disc(duration_seconds / route_median, 0.5) AS congestion_index,
    count(*) FILTER (2 * duration_seconds > 3 * route_median) AS slow_rides
FROM rides
GROUP BY 1
