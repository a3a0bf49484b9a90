-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
, o AS (
    SELECT source_airport_id AS airport_id, count(*) AS n, count(DISTINCT destination_airport_id) AS d FROM route GROUP BY 1
), i AS (
    SELECT destination_airport_id AS airport_id, count(*) AS n, count(DISTINCT source_airport_id) AS d FROM route GROUP BY 1
)
SELECT a.airport_id, CAST(coalesce(o.n, 0) AS BIGINT) AS outgoing_routes, CAST(coalesce(i.n, 0) AS BIGINT) AS incoming_routes,
    CAST(coalesce(o.n, 0) + coalesce(i.n, 0) AS BIGINT) AS total_routes,
    CAST(coalesce(o.d, 0) AS BIGINT) AS distinct_destinations, CAST(coalesce(i.d, 0) AS BIGINT) AS distinct_origins
FROM airport a LEFT JOIN o ON a.airport_id = o.airport_id LEFT JOIN i ON a.airport_id = i.airport_id
