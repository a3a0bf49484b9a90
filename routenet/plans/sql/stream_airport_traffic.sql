-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
, ends AS (
    SELECT source_airport_id AS airport_id, 1 AS o, 0 AS i FROM route
    UNION ALL SELECT destination_airport_id, 0, 1 FROM route
)
SELECT airport_id, CAST(sum(o) AS BIGINT) AS outgoing_routes, CAST(sum(i) AS BIGINT) AS incoming_routes
FROM ends GROUP BY airport_id
