-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
SELECT 'routes.airline_id -> airlines.airline_id' AS relationship, CAST(count(DISTINCT airline_id) AS BIGINT) AS missing_references FROM route WHERE airline_id IS NOT NULL AND airline_id NOT IN (SELECT airline_id FROM airline WHERE airline_id IS NOT NULL)
UNION ALL SELECT 'routes.source_airport_id -> airports.airport_id' AS relationship, CAST(count(DISTINCT source_airport_id) AS BIGINT) AS missing_references FROM route WHERE source_airport_id IS NOT NULL AND source_airport_id NOT IN (SELECT airport_id FROM airport WHERE airport_id IS NOT NULL)
UNION ALL SELECT 'routes.destination_airport_id -> airports.airport_id' AS relationship, CAST(count(DISTINCT destination_airport_id) AS BIGINT) AS missing_references FROM route WHERE destination_airport_id IS NOT NULL AND destination_airport_id NOT IN (SELECT airport_id FROM airport WHERE airport_id IS NOT NULL)
UNION ALL SELECT 'route_equipment.plane_iata_code -> planes.plane_iata_code' AS relationship, CAST(count(DISTINCT plane_iata_code) AS BIGINT) AS missing_references FROM route_equipment WHERE plane_iata_code IS NOT NULL AND plane_iata_code NOT IN (SELECT plane_iata_code FROM plane WHERE plane_iata_code IS NOT NULL)
UNION ALL SELECT 'airports.iso_code -> countries.iso_code' AS relationship, CAST(count(DISTINCT iso_code) AS BIGINT) AS missing_references FROM airport WHERE iso_code IS NOT NULL AND iso_code NOT IN (SELECT iso_code FROM country WHERE iso_code IS NOT NULL)
UNION ALL SELECT 'airlines.iso_code -> countries.iso_code' AS relationship, CAST(count(DISTINCT iso_code) AS BIGINT) AS missing_references FROM airline WHERE iso_code IS NOT NULL AND iso_code NOT IN (SELECT iso_code FROM country WHERE iso_code IS NOT NULL)
