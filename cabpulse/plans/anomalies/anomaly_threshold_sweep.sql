SELECT threshold, count(score) AS scored,
    count(*) FILTER (score > threshold) AS high_alerts,
    count(*) FILTER (score < -threshold) AS low_alerts,
    count(DISTINCT location_id) FILTER (abs(score) > threshold) AS zones_alerted
FROM (SELECT unnest([1.0, 1.5, 2.0, 2.5, 3.0])::DECIMAL(2, 1) AS threshold)
LEFT JOIN scored_zone_days ON true
GROUP BY 1
