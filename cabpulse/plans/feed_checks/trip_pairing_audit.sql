WITH sides AS (
    SELECT trip_id, event_type, count(*) AS messages, count(DISTINCT event_time) AS times, min(event_time) AS earliest
    FROM trip_messages
    WHERE trip_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY 1, 2
)
SELECT trip_id,
    CASE
        WHEN s.messages IS NULL THEN 'no_start'
        WHEN e.messages IS NULL THEN 'no_end'
        WHEN s.times > 1 OR e.times > 1 THEN 'conflicting_times'
        WHEN e.earliest < s.earliest THEN 'end_before_start'
    END AS problem,
    coalesce(s.messages, 0) AS start_messages, coalesce(e.messages, 0) AS end_messages,
    s.earliest AS start_time, e.earliest AS end_time
FROM (SELECT * FROM sides WHERE event_type = 'pickup') AS s
FULL JOIN (SELECT * FROM sides WHERE event_type = 'dropoff') AS e USING (trip_id)
WHERE problem IS NOT NULL
