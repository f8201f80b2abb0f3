SELECT
    count(*) AS trip_rows,
    2 * count(*) AS total_events,
    (SELECT epoch(min(event_time))::BIGINT FROM file_events) AS first_event_time,
    count(*) - count(tpep_pickup_datetime) AS trips_without_time,
    (SELECT count(*) FROM pickups SEMI JOIN closed_file_hours USING (hour_start)) AS trips_in_closed_hours,
    (SELECT count(*) FROM pickups ANTI JOIN closed_file_hours USING (hour_start)) AS trips_in_open_hours,
    (SELECT count(*) FROM pickups SEMI JOIN closed_file_days USING (day_start)) AS trips_in_closed_days
FROM trips
