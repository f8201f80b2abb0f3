WITH pieces AS (
    SELECT hour_start, greatest(pickup_time, hour_start) AS enters,
        least(dropoff_time, hour_start + INTERVAL 1 HOUR) AS leaves
    FROM (
        SELECT *, unnest(range(date_trunc('hour', pickup_time), dropoff_time, INTERVAL 1 HOUR)) AS hour_start
        FROM records
        WHERE duration_seconds BETWEEN 1 AND 86400
    )
),
loads AS (
    SELECT moment.hour_start, count(*) AS under_way
    FROM (SELECT DISTINCT hour_start, enters FROM pieces) AS moment
    JOIN pieces AS p ON p.hour_start = moment.hour_start AND p.enters <= moment.enters AND moment.enters < p.leaves
    GROUP BY moment.hour_start, moment.enters
)
SELECT hour_start, count(*) AS active_trips, peak_trips,
    sum(date_diff('second', enters, leaves))::BIGINT AS occupied_seconds
FROM pieces
JOIN (SELECT hour_start, max(under_way) AS peak_trips FROM loads GROUP BY 1) USING (hour_start)
GROUP BY hour_start, peak_trips
