WITH messages AS (
    SELECT *, make_timestamp(floor(epoch(appended_at) / 10)::BIGINT * 10000000) AS since FROM published_days
),
counts AS (
    SELECT batch_start, day_start, arg_max(daily_trip_count, msg_offset) AS daily_trip_count
    FROM (SELECT DISTINCT since AS batch_start FROM messages) JOIN messages ON since <= batch_start
    GROUP BY 1, 2
),
baselines AS (
    SELECT *, avg(daily_trip_count) OVER w AS expected, stddev_pop(daily_trip_count) OVER w AS stddev
    FROM counts
    WINDOW w AS (PARTITION BY batch_start, dayname(day_start))
),
statuses AS (
    SELECT *, round((daily_trip_count - expected) / nullif(stddev, 0), 10) AS score,
        CASE WHEN score > 1.5 THEN 'HIGH' WHEN score < -1.5 THEN 'LOW' ELSE 'NORMAL' END AS status
    FROM baselines
)
SELECT batch_start, day_start,
    lag(status, 1, 'NORMAL') OVER (PARTITION BY day_start ORDER BY batch_start) AS previous_status,
    status, daily_trip_count, expected, stddev
FROM statuses
QUALIFY status <> previous_status
