-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
, pairs AS (
    SELECT source_airport_id AS s, destination_airport_id AS d, count(*) AS n FROM route
    WHERE source_airport_id <> destination_airport_id GROUP BY 1, 2
)
SELECT s AS source_airport_id, d AS destination_airport_id, n AS route_count FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM pairs q WHERE q.s = p.d AND q.d = p.s)
