-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
SELECT iata_code, count(*) AS airports, min(airport_id) AS min_airport_id, max(airport_id) AS max_airport_id
FROM airport WHERE iata_code IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
