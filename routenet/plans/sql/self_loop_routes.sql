-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
SELECT route_id, airline_id, source_airport_id AS airport_id, stops FROM route
WHERE source_airport_id = destination_airport_id
