SELECT trip_id, msg_offset, event_time AS start_time, location_id AS start_location_id
FROM starts
WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY msg_offset) = 1
