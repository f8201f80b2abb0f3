WITH hours AS (
    SELECT period_start, min(msg_offset) AS closing_offset
    FROM (SELECT date_trunc('hour', event_time) AS period_start, min(msg_offset) AS first_own FROM starts GROUP BY 1)
    JOIN starts ON event_time >= period_start + INTERVAL 3610 SECOND
    GROUP BY period_start, first_own
    HAVING first_own < closing_offset
),
days AS (
    SELECT day_start, arg_min(closing_offset, period_start) AS closing_offset
    FROM (SELECT DISTINCT period_start::DATE::TIMESTAMP AS day_start FROM hours)
    JOIN hours ON period_start >= day_start + INTERVAL 25 HOUR
    GROUP BY 1
)
SELECT level, period_start, closing_offset, date_trunc('second', appended_at) AS closed_at,
    date_diff('second', period_start, closed_at) - length AS delay_seconds
FROM (SELECT 'hour' AS level, *, 3600 AS length FROM hours UNION ALL SELECT 'day', *, 86400 FROM days)
JOIN starts ON msg_offset = closing_offset
