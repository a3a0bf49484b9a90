-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
, ends AS (
    SELECT r.airline_id, r.source_airport_id AS airport_id FROM route r
    UNION ALL SELECT r.airline_id, r.destination_airport_id FROM route r
)
SELECT e.airline_id, t.total_routes, count(DISTINCT a.iso_code) AS countries_served, count(DISTINCT e.airport_id) AS airports_served
FROM ends e JOIN airport a ON e.airport_id = a.airport_id
JOIN (SELECT airline_id, count(*) AS total_routes FROM route GROUP BY 1) t ON e.airline_id = t.airline_id
GROUP BY e.airline_id, t.total_routes
