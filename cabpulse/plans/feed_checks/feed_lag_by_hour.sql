SELECT topic, date_trunc('hour', appended_at) AS arrival_hour, count(*) AS messages,
    count(*) - count(behind) AS unreadable, count(*) FILTER (behind > 10) AS delayed,
    avg(behind) AS mean_lag_seconds, max(behind) AS max_lag_seconds
FROM (SELECT *, floor(epoch(appended_at))::BIGINT - seconds AS behind FROM trip_messages)
GROUP BY 1, 2
