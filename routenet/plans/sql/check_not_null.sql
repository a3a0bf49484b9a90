-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
SELECT 'country' AS table_name, 'iso_code' AS column_name, CAST(count(*) FILTER (WHERE iso_code IS NULL) AS BIGINT) AS null_count FROM country
UNION ALL SELECT 'country' AS table_name, 'country_name' AS column_name, CAST(count(*) FILTER (WHERE country_name IS NULL) AS BIGINT) AS null_count FROM country
UNION ALL SELECT 'plane' AS table_name, 'plane_iata_code' AS column_name, CAST(count(*) FILTER (WHERE plane_iata_code IS NULL) AS BIGINT) AS null_count FROM plane
UNION ALL SELECT 'plane' AS table_name, 'plane_name' AS column_name, CAST(count(*) FILTER (WHERE plane_name IS NULL) AS BIGINT) AS null_count FROM plane
UNION ALL SELECT 'airport' AS table_name, 'airport_id' AS column_name, CAST(count(*) FILTER (WHERE airport_id IS NULL) AS BIGINT) AS null_count FROM airport
UNION ALL SELECT 'airport' AS table_name, 'airport_name' AS column_name, CAST(count(*) FILTER (WHERE airport_name IS NULL) AS BIGINT) AS null_count FROM airport
UNION ALL SELECT 'airline' AS table_name, 'airline_id' AS column_name, CAST(count(*) FILTER (WHERE airline_id IS NULL) AS BIGINT) AS null_count FROM airline
UNION ALL SELECT 'airline' AS table_name, 'airline_name' AS column_name, CAST(count(*) FILTER (WHERE airline_name IS NULL) AS BIGINT) AS null_count FROM airline
UNION ALL SELECT 'route' AS table_name, 'route_id' AS column_name, CAST(count(*) FILTER (WHERE route_id IS NULL) AS BIGINT) AS null_count FROM route
UNION ALL SELECT 'route_equipment' AS table_name, 'route_id' AS column_name, CAST(count(*) FILTER (WHERE route_id IS NULL) AS BIGINT) AS null_count FROM route_equipment
UNION ALL SELECT 'route_equipment' AS table_name, 'plane_iata_code' AS column_name, CAST(count(*) FILTER (WHERE plane_iata_code IS NULL) AS BIGINT) AS null_count FROM route_equipment
