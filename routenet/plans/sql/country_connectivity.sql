-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
, rs AS (
    SELECT r.source_airport_id, src.iso_code AS s, dst.iso_code AS d
    FROM route r JOIN airport src ON r.source_airport_id = src.airport_id
    JOIN airport dst ON r.destination_airport_id = dst.airport_id
    WHERE src.iso_code IS NOT NULL AND dst.iso_code IS NOT NULL
), agg AS (
    SELECT s AS iso_code, sum(CASE WHEN s = d THEN 1 ELSE 0 END) AS dom, sum(CASE WHEN s <> d THEN 1 ELSE 0 END) AS intl,
        count(DISTINCT CASE WHEN s <> d THEN d END) AS dc, count(DISTINCT source_airport_id) AS ap
    FROM rs GROUP BY 1
)
SELECT c.iso_code, CAST(coalesce(dom, 0) AS BIGINT) AS domestic_routes, CAST(coalesce(intl, 0) AS BIGINT) AS international_departures,
    CAST(coalesce(dc, 0) AS BIGINT) AS destination_countries, CAST(coalesce(ap, 0) AS BIGINT) AS airports_with_departures
FROM country c LEFT JOIN agg ON c.iso_code = agg.iso_code
