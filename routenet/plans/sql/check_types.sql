-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
SELECT 'country' AS table_name, 'iso_code' AS column_name, CAST(count(*) FILTER (WHERE iso_code IS NOT NULL AND length(iso_code) > 2) AS BIGINT) AS violations FROM country
UNION ALL SELECT 'country' AS table_name, 'country_name' AS column_name, CAST(count(*) FILTER (WHERE country_name IS NOT NULL AND length(country_name) > 100) AS BIGINT) AS violations FROM country
UNION ALL SELECT 'plane' AS table_name, 'plane_iata_code' AS column_name, CAST(count(*) FILTER (WHERE plane_iata_code IS NOT NULL AND length(plane_iata_code) > 3) AS BIGINT) AS violations FROM plane
UNION ALL SELECT 'plane' AS table_name, 'plane_name' AS column_name, CAST(count(*) FILTER (WHERE plane_name IS NOT NULL AND length(plane_name) > 100) AS BIGINT) AS violations FROM plane
UNION ALL SELECT 'plane' AS table_name, 'plane_icao_code' AS column_name, CAST(count(*) FILTER (WHERE plane_icao_code IS NOT NULL AND length(plane_icao_code) > 4) AS BIGINT) AS violations FROM plane
UNION ALL SELECT 'airport' AS table_name, 'airport_name' AS column_name, CAST(count(*) FILTER (WHERE airport_name IS NOT NULL AND length(airport_name) > 150) AS BIGINT) AS violations FROM airport
UNION ALL SELECT 'airport' AS table_name, 'city' AS column_name, CAST(count(*) FILTER (WHERE city IS NOT NULL AND length(city) > 100) AS BIGINT) AS violations FROM airport
UNION ALL SELECT 'airport' AS table_name, 'iso_code' AS column_name, CAST(count(*) FILTER (WHERE iso_code IS NOT NULL AND length(iso_code) > 2) AS BIGINT) AS violations FROM airport
UNION ALL SELECT 'airport' AS table_name, 'iata_code' AS column_name, CAST(count(*) FILTER (WHERE iata_code IS NOT NULL AND length(iata_code) > 3) AS BIGINT) AS violations FROM airport
UNION ALL SELECT 'airport' AS table_name, 'icao_code' AS column_name, CAST(count(*) FILTER (WHERE icao_code IS NOT NULL AND length(icao_code) > 4) AS BIGINT) AS violations FROM airport
UNION ALL SELECT 'airport' AS table_name, 'dst' AS column_name, CAST(count(*) FILTER (WHERE dst IS NOT NULL AND length(dst) > 1) AS BIGINT) AS violations FROM airport
UNION ALL SELECT 'airport' AS table_name, 'tz_database_time_zone' AS column_name, CAST(count(*) FILTER (WHERE tz_database_time_zone IS NOT NULL AND length(tz_database_time_zone) > 50) AS BIGINT) AS violations FROM airport
UNION ALL SELECT 'airline' AS table_name, 'airline_name' AS column_name, CAST(count(*) FILTER (WHERE airline_name IS NOT NULL AND length(airline_name) > 150) AS BIGINT) AS violations FROM airline
UNION ALL SELECT 'airline' AS table_name, 'alias' AS column_name, CAST(count(*) FILTER (WHERE alias IS NOT NULL AND length(alias) > 100) AS BIGINT) AS violations FROM airline
UNION ALL SELECT 'airline' AS table_name, 'iata_code' AS column_name, CAST(count(*) FILTER (WHERE iata_code IS NOT NULL AND length(iata_code) > 3) AS BIGINT) AS violations FROM airline
UNION ALL SELECT 'airline' AS table_name, 'icao_code' AS column_name, CAST(count(*) FILTER (WHERE icao_code IS NOT NULL AND length(icao_code) > 5) AS BIGINT) AS violations FROM airline
UNION ALL SELECT 'airline' AS table_name, 'callsign' AS column_name, CAST(count(*) FILTER (WHERE callsign IS NOT NULL AND length(callsign) > 100) AS BIGINT) AS violations FROM airline
UNION ALL SELECT 'airline' AS table_name, 'iso_code' AS column_name, CAST(count(*) FILTER (WHERE iso_code IS NOT NULL AND length(iso_code) > 2) AS BIGINT) AS violations FROM airline
UNION ALL SELECT 'airline' AS table_name, 'active' AS column_name, CAST(count(*) FILTER (WHERE active IS NOT NULL AND length(active) > 1) AS BIGINT) AS violations FROM airline
UNION ALL SELECT 'route_equipment' AS table_name, 'plane_iata_code' AS column_name, CAST(count(*) FILTER (WHERE plane_iata_code IS NOT NULL AND length(plane_iata_code) > 3) AS BIGINT) AS violations FROM route_equipment
UNION ALL SELECT 'airport', 'latitude', CAST(count(*) FILTER (WHERE latitude IS NOT NULL AND TRY_CAST(latitude AS DECIMAL(9,6)) IS NULL) AS BIGINT) FROM airport
UNION ALL SELECT 'airport', 'longitude', CAST(count(*) FILTER (WHERE longitude IS NOT NULL AND TRY_CAST(longitude AS DECIMAL(9,6)) IS NULL) AS BIGINT) FROM airport
UNION ALL SELECT 'airport', 'altitude', CAST(count(*) FILTER (WHERE altitude IS NOT NULL AND TRY_CAST(altitude AS INTEGER) IS NULL) AS BIGINT) FROM airport
UNION ALL SELECT 'airport', 'timezone_offset', CAST(count(*) FILTER (WHERE timezone_offset IS NOT NULL AND TRY_CAST(timezone_offset AS DECIMAL(4,2)) IS NULL) AS BIGINT) FROM airport
UNION ALL SELECT 'route', 'stops', CAST(count(*) FILTER (WHERE stops IS NOT NULL AND TRY_CAST(stops AS INTEGER) IS NULL) AS BIGINT) FROM route
