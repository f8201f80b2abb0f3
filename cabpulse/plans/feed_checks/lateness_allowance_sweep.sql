WITH arrivals AS (
    SELECT seconds, max(seconds) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM starts
)
SELECT allowance_seconds, count(seconds) AS starts,
    count(*) FILTER (seconds < newest - allowance_seconds) AS late_starts,
    count(*) FILTER ((seconds // 3600 + 1) * 3600 <= newest - allowance_seconds) AS lost_starts
FROM (SELECT unnest([0, 10, 60, 600, 3600, 86400]) AS allowance_seconds)
LEFT JOIN arrivals ON true
GROUP BY 1
