WITH centred AS (
    SELECT *, median(trip_count) OVER (PARTITION BY dayname(hour_start), hour(hour_start)) AS expected
    FROM every_file_hour
),
spread AS (
    SELECT *, median(abs(trip_count - expected)) OVER (PARTITION BY dayname(hour_start), hour(hour_start)) AS mad
    FROM centred
)
SELECT *, (trip_count - expected) / (1.4826 * nullif(mad, 0)) AS score,
    CASE WHEN score > 3.5 THEN 'HIGH' WHEN score < -3.5 THEN 'LOW' END AS anomaly_type
FROM spread
