SELECT msg_offset, trip_id, location_id AS end_location_id, event_time AS end_time
FROM trip_messages
WHERE topic = 'trip-end'
