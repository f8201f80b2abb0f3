WITH dated AS (
    SELECT timezone('America/New_York', to_timestamp(seconds))::DATE AS local_date, seconds FROM starts
)
SELECT local_date, dayname(local_date) AS day_of_week,
    make_timestamp(epoch_us(timezone('America/New_York', local_date::TIMESTAMP))) AS day_start_utc,
    ((epoch(timezone('America/New_York', (local_date + 1)::TIMESTAMP)) - epoch(day_start_utc)) / 3600)::INTEGER
        AS day_hours,
    count(*) AS daily_trip_count, count(DISTINCT seconds // 3600) AS hours_with_data
FROM dated
GROUP BY local_date
