-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
SELECT 'airport.iso_code->country' AS constraint_name, CAST(count(*) AS BIGINT) AS orphan_rows FROM airport WHERE iso_code IS NOT NULL AND iso_code NOT IN (SELECT iso_code FROM country WHERE iso_code IS NOT NULL)
UNION ALL SELECT 'airline.iso_code->country' AS constraint_name, CAST(count(*) AS BIGINT) AS orphan_rows FROM airline WHERE iso_code IS NOT NULL AND iso_code NOT IN (SELECT iso_code FROM country WHERE iso_code IS NOT NULL)
UNION ALL SELECT 'route.airline_id->airline' AS constraint_name, CAST(count(*) AS BIGINT) AS orphan_rows FROM route WHERE airline_id IS NOT NULL AND airline_id NOT IN (SELECT airline_id FROM airline WHERE airline_id IS NOT NULL)
UNION ALL SELECT 'route.source_airport_id->airport' AS constraint_name, CAST(count(*) AS BIGINT) AS orphan_rows FROM route WHERE source_airport_id IS NOT NULL AND source_airport_id NOT IN (SELECT airport_id FROM airport WHERE airport_id IS NOT NULL)
UNION ALL SELECT 'route.destination_airport_id->airport' AS constraint_name, CAST(count(*) AS BIGINT) AS orphan_rows FROM route WHERE destination_airport_id IS NOT NULL AND destination_airport_id NOT IN (SELECT airport_id FROM airport WHERE airport_id IS NOT NULL)
UNION ALL SELECT 'route_equipment.route_id->route' AS constraint_name, CAST(count(*) AS BIGINT) AS orphan_rows FROM route_equipment WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM route WHERE route_id IS NOT NULL)
UNION ALL SELECT 'route_equipment.plane_iata_code->plane' AS constraint_name, CAST(count(*) AS BIGINT) AS orphan_rows FROM route_equipment WHERE plane_iata_code IS NOT NULL AND plane_iata_code NOT IN (SELECT plane_iata_code FROM plane WHERE plane_iata_code IS NOT NULL)
