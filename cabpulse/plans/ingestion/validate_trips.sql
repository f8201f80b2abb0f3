SELECT file_month, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    CASE
        WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_time'
        WHEN pulocationid IS NULL OR dolocationid IS NULL THEN 'missing_zone'
        WHEN pulocationid NOT IN (SELECT location_id FROM zones)
            OR dolocationid NOT IN (SELECT location_id FROM zones) THEN 'unknown_zone'
        WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'negative_duration'
        WHEN strftime(tpep_pickup_datetime, '%Y-%m') <> file_month THEN 'outside_month'
        WHEN copy_number > 1 THEN 'repeat'
    END AS reason
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, passenger_count,
            trip_distance, store_and_fwd_flag, payment_type, fare_amount, tip_amount, total_amount, file_month
    ) AS copy_number
    FROM trips
)
WHERE reason IS NOT NULL
