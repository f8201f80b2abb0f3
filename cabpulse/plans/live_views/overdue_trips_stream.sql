SELECT DISTINCT s.trip_id, s.event_time AS start_time, s.event_time + INTERVAL 21600 SECOND AS deadline
FROM starts AS s
ANTI JOIN ends AS e ON e.trip_id = s.trip_id AND e.seconds - s.seconds BETWEEN 0 AND 21600
WHERE s.trip_id IS NOT NULL
    AND s.seconds + 21600 < (SELECT max(seconds) - 10 FROM starts WHERE trip_id IS NOT NULL)
    AND s.seconds + 21600 < (SELECT max(seconds) - 10 FROM ends WHERE trip_id IS NOT NULL)
