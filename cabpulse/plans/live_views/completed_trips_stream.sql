SELECT DISTINCT s.trip_id, s.event_time AS start_time, e.event_time AS end_time,
    s.location_id AS start_location_id, e.location_id AS end_location_id, e.seconds - s.seconds AS duration_seconds
FROM starts AS s
JOIN ends AS e ON e.trip_id = s.trip_id AND e.seconds - s.seconds BETWEEN 0 AND 21600
