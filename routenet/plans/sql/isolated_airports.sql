-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
SELECT airport_id, airport_name, iata_code, iso_code FROM airport a
WHERE NOT EXISTS (SELECT 1 FROM route r WHERE r.source_airport_id = a.airport_id OR r.destination_airport_id = a.airport_id)
