-- The cleaning rules restated in plain SQL (DuckDB dialect), as an independent check of
-- the Spark jobs.  Reads the five feed tables under their own names and defines the
-- curated tables and reject reports as common table expressions.  A query file
-- continues this WITH list: it starts either with ", name AS (...)" or with SELECT.
--
-- Missing: NULL, exactly \N (written chr(92) || 'N') or empty.  Text is then stripped
-- of outer white space and blank text is NULL.  Numbers match an optional sign, digits,
-- an optional decimal part and an optional exponent, and are parsed as exact decimals.
WITH
country_s AS (
    SELECT feed_row,
        NULLIF(regexp_replace(CASE WHEN name IN (chr(92) || 'N', '') THEN NULL ELSE name END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS name,
        NULLIF(regexp_replace(CASE WHEN iso_code IN (chr(92) || 'N', '') THEN NULL ELSE iso_code END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS iso_code
    FROM country_feed
),
country_ordered AS (
    SELECT feed_row, upper(iso_code) AS iso_code, name AS country_name
    FROM country_s
    WHERE iso_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upper(iso_code) ORDER BY feed_row) = 1
),
country AS (
    SELECT iso_code, country_name FROM country_ordered
),
country_lookup AS (
    SELECT country_name, arg_min(iso_code, feed_row) AS iso_code
    FROM country_ordered GROUP BY country_name
),
airport_s AS (
    SELECT feed_row,
        NULLIF(regexp_replace(CASE WHEN airport_id IN (chr(92) || 'N', '') THEN NULL ELSE airport_id END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS airport_id,
        NULLIF(regexp_replace(CASE WHEN name IN (chr(92) || 'N', '') THEN NULL ELSE name END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS name,
        NULLIF(regexp_replace(CASE WHEN city IN (chr(92) || 'N', '') THEN NULL ELSE city END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS city,
        NULLIF(regexp_replace(CASE WHEN country_name IN (chr(92) || 'N', '') THEN NULL ELSE country_name END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS country_name,
        NULLIF(regexp_replace(CASE WHEN iata_code IN (chr(92) || 'N', '') THEN NULL ELSE iata_code END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS iata_code,
        NULLIF(regexp_replace(CASE WHEN icao_code IN (chr(92) || 'N', '') THEN NULL ELSE icao_code END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS icao_code,
        NULLIF(regexp_replace(CASE WHEN latitude IN (chr(92) || 'N', '') THEN NULL ELSE latitude END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS latitude,
        NULLIF(regexp_replace(CASE WHEN longitude IN (chr(92) || 'N', '') THEN NULL ELSE longitude END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS longitude,
        NULLIF(regexp_replace(CASE WHEN altitude IN (chr(92) || 'N', '') THEN NULL ELSE altitude END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS altitude,
        NULLIF(regexp_replace(CASE WHEN timezone_offset IN (chr(92) || 'N', '') THEN NULL ELSE timezone_offset END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS timezone_offset,
        NULLIF(regexp_replace(CASE WHEN dst IN (chr(92) || 'N', '') THEN NULL ELSE dst END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS dst,
        NULLIF(regexp_replace(CASE WHEN tz_database_timezone IN (chr(92) || 'N', '') THEN NULL ELSE tz_database_timezone END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS tz_database_timezone,
        CASE WHEN type IN (chr(92) || 'N', '') THEN NULL ELSE type END AS type
    FROM airport_feed
),
airport_n AS (
    SELECT *,
        CASE WHEN regexp_full_match(airport_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(airport_id AS DECIMAL(38,18)) END AS airport_id_d,
        CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(latitude AS DECIMAL(38,18)) END AS latitude_d,
        CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(longitude AS DECIMAL(38,18)) END AS longitude_d,
        CASE WHEN regexp_full_match(altitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(altitude AS DECIMAL(38,18)) END AS altitude_d,
        CASE WHEN regexp_full_match(timezone_offset, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(timezone_offset AS DECIMAL(38,18)) END AS timezone_offset_d
    FROM airport_s
),
airport_parsed AS (
    SELECT a.feed_row,
        CASE WHEN airport_id_d = floor(airport_id_d)
              AND airport_id_d BETWEEN -9223372036854775808 AND 9223372036854775807
            THEN CAST(airport_id_d AS BIGINT) END AS airport_id,
        a.name AS airport_name,
        a.city,
        a.country_name,
        upper(a.iata_code) AS iata_code,
        upper(a.icao_code) AS icao_code,
        TRY_CAST(round(latitude_d, 6) AS DECIMAL(9,6)) AS latitude,
        TRY_CAST(round(longitude_d, 6) AS DECIMAL(9,6)) AS longitude,
        CASE WHEN altitude_d = floor(altitude_d) AND altitude_d BETWEEN -2147483648 AND 2147483647
            THEN CAST(altitude_d AS INTEGER) END AS altitude,
        TRY_CAST(round(timezone_offset_d, 2) AS DECIMAL(4,2)) AS timezone_offset,
        upper(a.dst) AS dst,
        a.tz_database_timezone AS tz_database_time_zone,
        l.iso_code
    FROM airport_n a LEFT JOIN country_lookup l ON a.country_name = l.country_name
),
airport AS (
    SELECT airport_id, airport_name, city, iso_code, iata_code, icao_code, latitude, longitude,
        altitude, timezone_offset, dst, tz_database_time_zone
    FROM airport_parsed
    WHERE airport_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY feed_row) = 1
),
unmatched_airport_countries AS (
    SELECT DISTINCT airport_id, airport_name, city, country_name
    FROM airport_parsed WHERE iso_code IS NULL
),
airline_s AS (
    SELECT feed_row,
        NULLIF(regexp_replace(CASE WHEN airline_id IN (chr(92) || 'N', '') THEN NULL ELSE airline_id END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS airline_id,
        NULLIF(regexp_replace(CASE WHEN name IN (chr(92) || 'N', '') THEN NULL ELSE name END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS name,
        NULLIF(regexp_replace(CASE WHEN alias IN (chr(92) || 'N', '') THEN NULL ELSE alias END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS alias,
        NULLIF(regexp_replace(CASE WHEN iata_code IN (chr(92) || 'N', '') THEN NULL ELSE iata_code END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS iata_code,
        NULLIF(regexp_replace(CASE WHEN icao_code IN (chr(92) || 'N', '') THEN NULL ELSE icao_code END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS icao_code,
        NULLIF(regexp_replace(CASE WHEN callsign IN (chr(92) || 'N', '') THEN NULL ELSE callsign END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS callsign,
        NULLIF(regexp_replace(CASE WHEN country_name IN (chr(92) || 'N', '') THEN NULL ELSE country_name END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS country_name,
        NULLIF(regexp_replace(CASE WHEN active IN (chr(92) || 'N', '') THEN NULL ELSE active END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS active
    FROM airline_feed
),
airline_n AS (
    SELECT *,
        CASE WHEN regexp_full_match(airline_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(airline_id AS DECIMAL(38,18)) END AS airline_id_d
    FROM airline_s
),
airline_parsed AS (
    SELECT a.feed_row,
        CASE WHEN airline_id_d = floor(airline_id_d)
              AND airline_id_d BETWEEN -9223372036854775808 AND 9223372036854775807
            THEN CAST(airline_id_d AS BIGINT) END AS airline_id,
        a.name AS airline_name,
        a.alias,
        upper(a.iata_code) AS iata_code,
        upper(a.icao_code) AS icao_code,
        a.callsign,
        a.country_name,
        upper(a.active) AS active,
        l.iso_code
    FROM airline_n a LEFT JOIN country_lookup l ON a.country_name = l.country_name
),
airline AS (
    SELECT airline_id, airline_name, alias, iata_code, icao_code, callsign, iso_code, active
    FROM airline_parsed
    WHERE airline_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY airline_id ORDER BY feed_row) = 1
),
unmatched_airline_countries AS (
    SELECT DISTINCT airline_id, airline_name, country_name
    FROM airline_parsed WHERE iso_code IS NULL
),
plane_s AS (
    SELECT feed_row,
        NULLIF(regexp_replace(CASE WHEN name IN (chr(92) || 'N', '') THEN NULL ELSE name END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS name,
        upper(NULLIF(regexp_replace(CASE WHEN iata_code IN (chr(92) || 'N', '') THEN NULL ELSE iata_code END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '')) AS iata_code,
        upper(NULLIF(regexp_replace(CASE WHEN icao_code IN (chr(92) || 'N', '') THEN NULL ELSE icao_code END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '')) AS icao_code
    FROM plane_feed
),
plane AS (
    SELECT iata_code AS plane_iata_code, name AS plane_name, icao_code AS plane_icao_code
    FROM plane_s
    WHERE iata_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY feed_row) = 1
),
route_s AS (
    SELECT feed_row,
        NULLIF(regexp_replace(CASE WHEN airline_code IN (chr(92) || 'N', '') THEN NULL ELSE airline_code END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS airline_code,
        NULLIF(regexp_replace(CASE WHEN airline_id IN (chr(92) || 'N', '') THEN NULL ELSE airline_id END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS airline_id,
        NULLIF(regexp_replace(CASE WHEN source_airport_code IN (chr(92) || 'N', '') THEN NULL ELSE source_airport_code END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS source_airport_code,
        NULLIF(regexp_replace(CASE WHEN source_airport_id IN (chr(92) || 'N', '') THEN NULL ELSE source_airport_id END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS source_airport_id,
        NULLIF(regexp_replace(CASE WHEN destination_airport_code IN (chr(92) || 'N', '') THEN NULL ELSE destination_airport_code END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS destination_airport_code,
        NULLIF(regexp_replace(CASE WHEN destination_airport_id IN (chr(92) || 'N', '') THEN NULL ELSE destination_airport_id END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS destination_airport_id,
        CASE WHEN codeshare IN (chr(92) || 'N', '') THEN NULL ELSE codeshare END AS codeshare,
        NULLIF(regexp_replace(CASE WHEN stops IN (chr(92) || 'N', '') THEN NULL ELSE stops END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS stops,
        NULLIF(regexp_replace(CASE WHEN equipment IN (chr(92) || 'N', '') THEN NULL ELSE equipment END,
            '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS equipment
    FROM route_feed
),
route_n AS (
    SELECT *,
        CASE WHEN regexp_full_match(airline_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(airline_id AS DECIMAL(38,18)) END AS airline_id_d,
        CASE WHEN regexp_full_match(source_airport_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(source_airport_id AS DECIMAL(38,18)) END AS source_airport_id_d,
        CASE WHEN regexp_full_match(destination_airport_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(destination_airport_id AS DECIMAL(38,18)) END AS destination_airport_id_d,
        CASE WHEN regexp_full_match(stops, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(stops AS DECIMAL(38,18)) END AS stops_d
    FROM route_s
),
route_parsed AS (
    SELECT feed_row,
        upper(airline_code) AS airline_code,
        CASE WHEN airline_id_d = floor(airline_id_d)
              AND airline_id_d BETWEEN -9223372036854775808 AND 9223372036854775807
            THEN CAST(airline_id_d AS BIGINT) END AS airline_id,
        upper(source_airport_code) AS source_airport_code,
        CASE WHEN source_airport_id_d = floor(source_airport_id_d)
              AND source_airport_id_d BETWEEN -9223372036854775808 AND 9223372036854775807
            THEN CAST(source_airport_id_d AS BIGINT) END AS source_airport_id,
        upper(destination_airport_code) AS destination_airport_code,
        CASE WHEN destination_airport_id_d = floor(destination_airport_id_d)
              AND destination_airport_id_d BETWEEN -9223372036854775808 AND 9223372036854775807
            THEN CAST(destination_airport_id_d AS BIGINT) END AS destination_airport_id,
        codeshare,
        CASE WHEN stops_d = floor(stops_d) AND stops_d BETWEEN -2147483648 AND 2147483647
            THEN CAST(stops_d AS INTEGER) END AS stops,
        equipment
    FROM route_n
),
route_flagged AS (
    SELECT r.*,
        (r.airline_id IN (SELECT airline_id FROM airline)
         AND r.source_airport_id IN (SELECT airport_id FROM airport)
         AND r.destination_airport_id IN (SELECT airport_id FROM airport)) IS TRUE AS valid
    FROM route_parsed r
),
rejected_routes AS (
    SELECT airline_code, airline_id, source_airport_code, source_airport_id,
        destination_airport_code, destination_airport_id, codeshare, stops, equipment
    FROM route_flagged WHERE NOT valid
),
route_numbered AS (
    SELECT row_number() OVER (ORDER BY first_feed_row) AS route_id, *
    FROM (
        SELECT airline_id, source_airport_id, destination_airport_id, stops, equipment,
            min(feed_row) AS first_feed_row
        FROM route_flagged WHERE valid
        GROUP BY airline_id, source_airport_id, destination_airport_id, stops, equipment
    ) d
),
route AS (
    SELECT route_id, airline_id, source_airport_id, destination_airport_id, stops
    FROM route_numbered
),
route_tokens AS (
    SELECT DISTINCT route_id, upper(t.token) AS plane_iata_code
    FROM route_numbered,
        unnest(regexp_extract_all(coalesce(equipment, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+')) AS t(token)
),
route_equipment AS (
    SELECT route_id, plane_iata_code FROM route_tokens
    WHERE plane_iata_code IN (SELECT plane_iata_code FROM plane)
),
unmatched_equipment_codes AS (
    SELECT route_id, plane_iata_code FROM route_tokens
    WHERE plane_iata_code NOT IN (SELECT plane_iata_code FROM plane)
)
