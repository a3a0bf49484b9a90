-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
SELECT source_airport_id, destination_airport_id, count(DISTINCT airline_id) AS airlines, count(*) AS route_count
FROM route GROUP BY 1, 2
