-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
, used AS (
    SELECT e.plane_iata_code, count(DISTINCT e.route_id) AS routes, count(DISTINCT r.airline_id) AS airlines
    FROM route_equipment e JOIN route r ON e.route_id = r.route_id GROUP BY 1
)
SELECT p.plane_iata_code, CAST(coalesce(u.routes, 0) AS BIGINT) AS routes, CAST(coalesce(u.airlines, 0) AS BIGINT) AS airlines
FROM plane p LEFT JOIN used u ON p.plane_iata_code = u.plane_iata_code
