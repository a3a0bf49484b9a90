-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
SELECT feed_row, airline_code, airline_id, source_airport_code, source_airport_id,
    destination_airport_code, destination_airport_id, codeshare, stops, equipment
FROM route_flagged WHERE NOT valid
