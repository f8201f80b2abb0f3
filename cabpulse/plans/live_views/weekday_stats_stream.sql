SELECT dayname(day_start) AS day_of_week, count(*) AS history,
    avg(daily_trip_count) AS expected, stddev_pop(daily_trip_count) AS stddev
FROM published_days
GROUP BY 1
