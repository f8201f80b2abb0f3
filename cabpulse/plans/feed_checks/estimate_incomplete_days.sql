WITH present AS (
    SELECT date_trunc('hour', hour_start) AS hour_start, arg_max(trip_count, msg_offset) AS trips
    FROM published_hours
    WHERE trip_count IS NOT NULL
    GROUP BY 1
),
every_hour AS (
    SELECT *, coalesce(avg(trips) OVER (PARTITION BY dayname(hour_start), hour(hour_start)), 0) AS usual
    FROM (
        SELECT unnest(range(min(hour_start)::DATE::TIMESTAMP, (max(hour_start)::DATE + 1)::TIMESTAMP, INTERVAL 1 HOUR))
            AS hour_start
        FROM present
    )
    LEFT JOIN present USING (hour_start)
)
SELECT hour_start::DATE::TIMESTAMP AS day_start, count(trips) AS hours_with_data,
    coalesce(sum(trips), 0)::BIGINT AS observed_trips, sum(usual) AS usual_trips,
    coalesce(observed_trips * usual_trips / nullif(sum(usual) FILTER (trips IS NOT NULL), 0), usual_trips)
        AS estimated_trips
FROM every_hour
GROUP BY 1
HAVING hours_with_data < 24
