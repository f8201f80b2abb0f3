SELECT location_id,
    count(*) FILTER (event_type = 'pickup') OVER (PARTITION BY location_id) AS pickups,
    count(*) FILTER (event_type = 'dropoff') OVER (PARTITION BY location_id) AS dropoffs,
    event_time AS last_event_time, event_type AS last_event_type, trip_id AS last_trip_id
FROM trip_messages
WHERE event_time IS NOT NULL AND location_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY event_time DESC, event_type DESC, msg_offset DESC) = 1
