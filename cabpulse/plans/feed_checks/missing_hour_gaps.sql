SELECT *, date_diff('hour', gap_start, gap_end) AS missing_hours
FROM (
    SELECT lag(present) OVER (ORDER BY present) + INTERVAL 1 HOUR AS gap_start, present AS gap_end
    FROM (SELECT DISTINCT date_trunc('hour', hour_start) AS present FROM published_hours WHERE trip_count IS NOT NULL)
)
WHERE gap_start < gap_end
