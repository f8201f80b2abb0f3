SELECT pulocationid, dolocationid, len(sorted) AS rides, list_avg(sorted) AS mean_seconds, sorted[1] AS min_seconds,
    sorted[(len(sorted) + 1) // 2] AS median_seconds, sorted[(9 * len(sorted) + 9) // 10] AS p90_seconds,
    sorted[-1] AS max_seconds
FROM (SELECT pulocationid, dolocationid, list_sort(list(duration_seconds)) AS sorted FROM rides GROUP BY 1, 2)
