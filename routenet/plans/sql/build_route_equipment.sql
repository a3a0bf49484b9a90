-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
SELECT * FROM route_equipment
