-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
, ends AS (
    SELECT source_airport_id AS airport_id FROM route UNION ALL SELECT destination_airport_id FROM route
), totals AS (SELECT airport_id, count(*) AS n FROM ends GROUP BY 1)
SELECT a.iso_code, CAST(row_number() OVER (PARTITION BY a.iso_code ORDER BY coalesce(t.n, 0) DESC, a.airport_id) AS INTEGER) AS rank,
    a.airport_id, CAST(coalesce(t.n, 0) AS BIGINT) AS total_routes
FROM airport a LEFT JOIN totals t ON a.airport_id = t.airport_id
WHERE a.iso_code IS NOT NULL
QUALIFY rank <= 5
