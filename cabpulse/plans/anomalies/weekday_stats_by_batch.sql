WITH means AS (
    SELECT *,
        count(*) OVER earlier AS n, coalesce(avg(daily_trip_count) OVER earlier, 0) AS m,
        count(*) OVER so_far AS history, avg(daily_trip_count) OVER so_far AS expected,
        stddev_pop(daily_trip_count) OVER so_far AS exact
    FROM (SELECT *, date_trunc('month', day_start)::TIMESTAMP AS batch_start FROM file_days)
    WINDOW so_far AS (PARTITION BY day_of_week ORDER BY batch_start),
        earlier AS (
            PARTITION BY day_of_week ORDER BY batch_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        )
)
SELECT batch_start, day_of_week, count(*) AS batch_days, history, expected,
    sqrt((n * pow(m - expected, 2) + sum(pow(daily_trip_count - expected, 2))) / history) AS batched_stddev,
    max(exact) AS exact_stddev
FROM means
GROUP BY batch_start, day_of_week, history, expected, n, m
