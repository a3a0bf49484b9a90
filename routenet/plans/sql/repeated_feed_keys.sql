-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
, keyed AS (
    SELECT 'country_feed' AS feed, upper(iso_code) AS key_value, feed_row, to_json(struct_pack(country_name := name)) AS v
    FROM country_s
    UNION ALL
    SELECT 'plane_feed', iata_code, feed_row, to_json(struct_pack(plane_name := name, plane_icao_code := icao_code))
    FROM plane_s
    UNION ALL
    SELECT 'airport_feed', CAST(airport_id AS VARCHAR), feed_row,
        to_json(struct_pack(airport_name, city, country_name, iata_code, icao_code, latitude, longitude, altitude,
            timezone_offset, dst, tz_database_time_zone, iso_code))
    FROM airport_parsed
    UNION ALL
    SELECT 'airline_feed', CAST(airline_id AS VARCHAR), feed_row,
        to_json(struct_pack(airline_name, alias, iata_code, icao_code, callsign, country_name, active, iso_code))
    FROM airline_parsed
)
SELECT feed, key_value, count(*) AS row_count, min(feed_row) AS kept_feed_row, count(DISTINCT v) > 1 AS conflicting
FROM keyed WHERE key_value IS NOT NULL
GROUP BY feed, key_value HAVING count(*) >= 2
