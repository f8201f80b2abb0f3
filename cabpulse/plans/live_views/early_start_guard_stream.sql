WITH believed AS (
    SELECT appended_at, make_timestamp(seconds * 1000000) AS event_time
    FROM (SELECT *, integers[list_position(field_names, 'time')] AS seconds FROM json_members)
    WHERE topic = 'unsynced-start' AND seconds BETWEEN 0 AND least(253402300799, epoch(appended_at) + 600)
),
deliveries AS (
    SELECT *, max(event_time) OVER (
        ORDER BY date_trunc('week', appended_at) RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS newest_before
    FROM believed
)
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS trip_count,
    min(event_time) AS first_trip_time, max(event_time) AS last_trip_time
FROM deliveries
WHERE (newest_before IS NULL OR hour_start + INTERVAL 3610 SECOND > newest_before)
    AND hour_start + INTERVAL 3610 SECOND <= (SELECT max(event_time) FROM believed)
GROUP BY 1
