-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
SELECT 'airport_feed' AS feed, 'airport_id' AS column_name, CAST(count(airport_id) AS BIGINT) AS present_values, CAST(count(*) FILTER (WHERE airport_id IS NOT NULL AND (CASE WHEN airport_id_d = floor(airport_id_d) AND airport_id_d BETWEEN -9223372036854775808 AND 9223372036854775807 THEN 1 END) IS NULL) AS BIGINT) AS failed_values FROM airport_n
UNION ALL SELECT 'airport_feed' AS feed, 'latitude' AS column_name, CAST(count(latitude) AS BIGINT) AS present_values, CAST(count(*) FILTER (WHERE latitude IS NOT NULL AND TRY_CAST(round(latitude_d, 6) AS DECIMAL(9,6)) IS NULL) AS BIGINT) AS failed_values FROM airport_n
UNION ALL SELECT 'airport_feed' AS feed, 'longitude' AS column_name, CAST(count(longitude) AS BIGINT) AS present_values, CAST(count(*) FILTER (WHERE longitude IS NOT NULL AND TRY_CAST(round(longitude_d, 6) AS DECIMAL(9,6)) IS NULL) AS BIGINT) AS failed_values FROM airport_n
UNION ALL SELECT 'airport_feed' AS feed, 'altitude' AS column_name, CAST(count(altitude) AS BIGINT) AS present_values, CAST(count(*) FILTER (WHERE altitude IS NOT NULL AND (CASE WHEN altitude_d = floor(altitude_d) AND altitude_d BETWEEN -2147483648 AND 2147483647 THEN 1 END) IS NULL) AS BIGINT) AS failed_values FROM airport_n
UNION ALL SELECT 'airport_feed' AS feed, 'timezone_offset' AS column_name, CAST(count(timezone_offset) AS BIGINT) AS present_values, CAST(count(*) FILTER (WHERE timezone_offset IS NOT NULL AND TRY_CAST(round(timezone_offset_d, 2) AS DECIMAL(4,2)) IS NULL) AS BIGINT) AS failed_values FROM airport_n
UNION ALL SELECT 'airline_feed' AS feed, 'airline_id' AS column_name, CAST(count(airline_id) AS BIGINT) AS present_values, CAST(count(*) FILTER (WHERE airline_id IS NOT NULL AND (CASE WHEN airline_id_d = floor(airline_id_d) AND airline_id_d BETWEEN -9223372036854775808 AND 9223372036854775807 THEN 1 END) IS NULL) AS BIGINT) AS failed_values FROM airline_n
UNION ALL SELECT 'route_feed' AS feed, 'airline_id' AS column_name, CAST(count(airline_id) AS BIGINT) AS present_values, CAST(count(*) FILTER (WHERE airline_id IS NOT NULL AND (CASE WHEN airline_id_d = floor(airline_id_d) AND airline_id_d BETWEEN -9223372036854775808 AND 9223372036854775807 THEN 1 END) IS NULL) AS BIGINT) AS failed_values FROM route_n
UNION ALL SELECT 'route_feed' AS feed, 'source_airport_id' AS column_name, CAST(count(source_airport_id) AS BIGINT) AS present_values, CAST(count(*) FILTER (WHERE source_airport_id IS NOT NULL AND (CASE WHEN source_airport_id_d = floor(source_airport_id_d) AND source_airport_id_d BETWEEN -9223372036854775808 AND 9223372036854775807 THEN 1 END) IS NULL) AS BIGINT) AS failed_values FROM route_n
UNION ALL SELECT 'route_feed' AS feed, 'destination_airport_id' AS column_name, CAST(count(destination_airport_id) AS BIGINT) AS present_values, CAST(count(*) FILTER (WHERE destination_airport_id IS NOT NULL AND (CASE WHEN destination_airport_id_d = floor(destination_airport_id_d) AND destination_airport_id_d BETWEEN -9223372036854775808 AND 9223372036854775807 THEN 1 END) IS NULL) AS BIGINT) AS failed_values FROM route_n
UNION ALL SELECT 'route_feed' AS feed, 'stops' AS column_name, CAST(count(stops) AS BIGINT) AS present_values, CAST(count(*) FILTER (WHERE stops IS NOT NULL AND (CASE WHEN stops_d = floor(stops_d) AND stops_d BETWEEN -2147483648 AND 2147483647 THEN 1 END) IS NULL) AS BIGINT) AS failed_values FROM route_n
