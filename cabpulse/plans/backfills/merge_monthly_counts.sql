SELECT
    date_trunc('hour', tpep_pickup_datetime) AS hour_start, pulocationid AS location_id, count(*) AS trip_count,
    date_trunc('second', min(tpep_pickup_datetime)) AS first_trip_time,
    date_trunc('second', max(tpep_pickup_datetime)) AS last_trip_time,
    count(DISTINCT file_month) AS files
FROM trips
WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
GROUP BY 1, 2
