SELECT day_of_week, day_of_week_num, count(*) AS history,
    avg(daily_trip_count) AS expected, stddev_pop(daily_trip_count) AS stddev
FROM file_days
GROUP BY 1, 2
