WITH gaps AS (
    SELECT lag(heard) OVER (ORDER BY heard) + INTERVAL 1 MINUTE AS silence_start, heard AS silence_end
    FROM (SELECT DISTINCT date_trunc('minute', appended_at) AS heard FROM trip_start_messages)
)
SELECT
    *, date_diff('minute', silence_start, silence_end) AS minutes,
    (SELECT count(*) FROM starts WHERE event_time >= silence_start AND event_time < silence_end) AS held_back
FROM gaps
WHERE minutes >= 60
