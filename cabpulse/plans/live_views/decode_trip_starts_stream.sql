SELECT msg_offset, trip_id, location_id AS start_location_id, event_time AS start_time
FROM trip_messages
WHERE topic = 'trip-start'
