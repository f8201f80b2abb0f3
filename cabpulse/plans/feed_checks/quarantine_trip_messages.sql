SELECT topic, msg_offset,
    CASE
        WHEN coalesce(msg_value, '') = '' THEN 'empty'
        WHEN NOT is_object THEN 'not_an_object'
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN trip_id IS NULL THEN 'bad_trip_id'
        WHEN location_id IS NULL THEN 'bad_location'
    END AS reason,
    msg_value
FROM trip_messages
WHERE reason IS NOT NULL
