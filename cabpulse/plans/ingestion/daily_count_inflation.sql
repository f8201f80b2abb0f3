SELECT *, 100 * (records - rides) / rides AS inflation_percent
FROM (
    SELECT
        tpep_pickup_datetime::DATE::TIMESTAMP AS day_start, count(*) AS records, count(DISTINCT ride) AS rides,
        count(DISTINCT ride) FILTER (total_amount < 0) AS reversed_rides
    FROM (
        SELECT *, (tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, abs(total_amount)) AS ride
        FROM trips
        WHERE tpep_pickup_datetime IS NOT NULL
    )
    GROUP BY 1
)
