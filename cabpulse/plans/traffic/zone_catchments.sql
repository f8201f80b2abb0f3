WITH RECURSIVE flows AS (
    SELECT pulocationid, dolocationid, count(*) AS n FROM trips WHERE pulocationid <> dolocationid GROUP BY 1, 2
),
strongest AS (
    SELECT pulocationid AS location_id, first(dolocationid ORDER BY n DESC, dolocationid) AS main_destination
    FROM flows
    GROUP BY 1
),
links AS (
    SELECT location_id AS a, main_destination AS b FROM strongest
    UNION SELECT main_destination, location_id FROM strongest
),
connected AS (
    SELECT location_id, location_id AS other FROM (SELECT unnest([pulocationid, dolocationid]) AS location_id FROM flows)
    UNION
    SELECT location_id, b FROM connected JOIN links ON a = other
)
SELECT location_id, main_destination, min(other) AS catchment_id, count(*) AS catchment_size
FROM connected
LEFT JOIN strongest USING (location_id)
GROUP BY 1, 2
