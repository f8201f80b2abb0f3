-- Views over the input tables that the statements of the jobs have in common.
WITH all_messages AS (
    SELECT 'trip-start' AS topic, * FROM trip_start_messages
    UNION ALL SELECT 'trip-end', * FROM trip_end_messages
    UNION ALL SELECT 'unsynced-start', * FROM unsynced_start_messages
    UNION ALL SELECT 'hourly-counts', * FROM hourly_count_messages
    UNION ALL SELECT 'daily-counts', * FROM daily_count_messages
),
json_objects AS (
    SELECT *, CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{') THEN msg_value END AS body
    FROM all_messages
),
-- The lists are reversed, so that the last of a repeated name is found first.
json_members AS (
    SELECT
        *,
        list_reverse(json_keys(body)) AS field_names,
        [CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v::VARCHAR AS BIGINT) END
            FOR v IN list_reverse(json_extract(body, '$.*'))] AS integers,
        [CASE WHEN regexp_matches(v ->> '$', '^\d{4}-\d\d-\d\dT\d\d:\d\d:[\d.]+(Z|[+-][\d:]+)$')
            THEN make_timestamp(epoch_us(TRY_CAST(v ->> '$' AS TIMESTAMPTZ))) END
            FOR v IN list_reverse(json_extract(body, '$.*'))] AS instants
    FROM json_objects
),
trip_messages AS (
    SELECT
        topic, msg_offset, appended_at, msg_value, body IS NOT NULL AS is_object,
        if(topic = 'trip-start', 'pickup', 'dropoff') AS event_type,
        integers[list_position(field_names, 'trip_id')] AS trip_id,
        integers[list_position(field_names, 'time')] AS sent_time,
        CASE WHEN sent_time BETWEEN 0 AND 253402300799 THEN sent_time END AS seconds,
        make_timestamp(seconds * 1000000) AS event_time,
        TRY_CAST(integers[list_position(field_names, if(topic = 'trip-start', 'PULocationID', 'DOLocationID'))]
            AS INTEGER) AS location_id
    FROM json_members
    WHERE topic IN ('trip-start', 'trip-end')
),
starts AS (SELECT * FROM trip_messages WHERE topic = 'trip-start' AND seconds IS NOT NULL),
ends AS (SELECT * FROM trip_messages WHERE topic = 'trip-end' AND seconds IS NOT NULL),
closed_live_hours AS (
    SELECT
        date_trunc('hour', event_time) AS hour_start, count(*) AS trip_count,
        min(event_time) AS first_trip_time, max(event_time) AS last_trip_time
    FROM starts
    GROUP BY 1
    HAVING hour_start + INTERVAL 3610 SECOND <= (SELECT max(event_time) FROM starts)
),
published_hours AS (
    SELECT
        msg_offset,
        instants[list_position(field_names, 'hour_start')] AS hour_start,
        integers[list_position(field_names, 'trip_count')] AS trip_count,
        instants[list_position(field_names, 'first_trip_time')] AS first_trip_time,
        instants[list_position(field_names, 'last_trip_time')] AS last_trip_time
    FROM json_members
    WHERE topic = 'hourly-counts' AND hour_start IS NOT NULL
),
published_days AS (
    SELECT
        msg_offset, appended_at,
        instants[list_position(field_names, 'day_start')] AS day_start,
        integers[list_position(field_names, 'daily_trip_count')] AS daily_trip_count
    FROM json_members
    WHERE topic = 'daily-counts' AND day_start IS NOT NULL AND daily_trip_count IS NOT NULL
),
arrival_means AS (
    SELECT *,
        count(*) OVER earlier AS n, coalesce(avg(daily_trip_count) OVER earlier, 0) AS m,
        count(*) OVER so_far AS history, avg(daily_trip_count) OVER so_far AS expected,
        stddev_pop(daily_trip_count) OVER so_far AS exact_stddev
    FROM (SELECT *, dayname(day_start) AS day_of_week, floor(epoch(appended_at) / 10) AS batch FROM published_days)
    WINDOW so_far AS (PARTITION BY day_of_week ORDER BY batch),
        earlier AS (PARTITION BY day_of_week ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
arrival_alerts AS (
    SELECT *, abs(daily_trip_count - expected) / stddev AS z_score,
        if(daily_trip_count > expected, 'HIGH', 'LOW') AS anomaly_type
    FROM (
        SELECT *, sqrt((n * pow(m - expected, 2)
            + sum(pow(daily_trip_count - expected, 2)) OVER (PARTITION BY day_of_week, batch)) / history) AS stddev
        FROM arrival_means
    )
    WHERE history >= 2 AND stddev > 0 AND round(z_score, 10) > 1.5
),
records AS (
    SELECT
        date_trunc('second', tpep_pickup_datetime) AS pickup_time,
        date_trunc('second', tpep_dropoff_datetime) AS dropoff_time,
        pulocationid, dolocationid,
        (epoch(dropoff_time) - epoch(pickup_time))::BIGINT AS duration_seconds
    FROM trips
),
file_events AS (
    SELECT pickup_time AS event_time, 'pickup' AS event_type, pulocationid AS location_id FROM records
    UNION ALL SELECT dropoff_time, 'dropoff', dolocationid FROM records
),
rides AS (
    SELECT *, quantile_disc(duration_seconds, 0.5) OVER (PARTITION BY pulocationid, dolocationid) AS route_median
    FROM records
    WHERE duration_seconds > 0 AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
),
pickups AS (
    SELECT
        pickup_time, pulocationid AS location_id,
        date_trunc('hour', pickup_time) AS hour_start, pickup_time::DATE::TIMESTAMP AS day_start
    FROM records
    WHERE pickup_time IS NOT NULL
),
zone_pickups AS (SELECT * FROM pickups WHERE location_id IS NOT NULL),
file_hours AS (
    SELECT hour_start, count(*) AS trip_count, min(pickup_time) AS first_trip_time, max(pickup_time) AS last_trip_time
    FROM pickups
    GROUP BY 1
),
file_days AS (
    SELECT
        day_start, count(*) AS daily_trip_count, count(DISTINCT hour_start) AS hours_with_data,
        min(pickup_time) AS first_trip_of_day, max(pickup_time) AS last_trip_of_day,
        dayname(day_start) AS day_of_week, (dayofweek(day_start) + 1)::INTEGER AS day_of_week_num
    FROM pickups
    GROUP BY 1
),
closed_file_hours AS (
    SELECT * FROM file_hours WHERE hour_start + INTERVAL 3610 SECOND <= (SELECT max(pickup_time) FROM pickups)
),
closed_file_days AS (
    SELECT * FROM file_days WHERE day_start + INTERVAL 25 HOUR <= (SELECT max(hour_start) FROM closed_file_hours)
),
every_file_hour AS (
    SELECT hour_start, coalesce(trip_count, 0) AS trip_count
    FROM (SELECT day_start + to_hours(unnest(range(24))) AS hour_start FROM file_days)
    LEFT JOIN file_hours USING (hour_start)
),
-- Scores are cut to ten places where they meet a threshold, so that exact ties stay ties.
scored_days AS (
    SELECT *, abs(daily_trip_count - expected) / nullif(stddev, 0) AS z_score,
        CASE WHEN round(z_score, 10) > 1.5 THEN if(daily_trip_count > expected, 'HIGH', 'LOW') END AS anomaly_type
    FROM (
        SELECT *, count(*) OVER w AS history, avg(daily_trip_count) OVER w AS expected,
            stddev_pop(daily_trip_count) OVER w AS stddev
        FROM file_days
        WINDOW w AS (PARTITION BY day_of_week)
    )
),
every_zone_day AS (
    SELECT location_id, day_start, dayname(day_start) AS day_of_week, count(pickup_time) AS x
    FROM (SELECT DISTINCT location_id FROM zone_pickups)
    CROSS JOIN (SELECT DISTINCT day_start FROM zone_pickups)
    LEFT JOIN zone_pickups USING (location_id, day_start)
    GROUP BY 1, 2
),
scored_zone_days AS (
    SELECT *, round((x - expected) / nullif(stddev, 0), 10) AS score
    FROM (
        SELECT *, count(*) OVER w AS history, avg(x) OVER w AS expected, stddev_pop(x) OVER w AS stddev
        FROM every_zone_day
        WINDOW w AS (PARTITION BY location_id, day_of_week)
    )
)
