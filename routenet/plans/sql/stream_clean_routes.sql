-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
SELECT first_feed_row, airline_id, source_airport_id, destination_airport_id, stops, equipment FROM route_numbered
