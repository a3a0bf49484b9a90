-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
, edges AS (
    SELECT DISTINCT source_airport_id AS src, destination_airport_id AS dst FROM route
), starts AS (
    SELECT airport_id FROM airport WHERE iata_code = (SELECT iata_code FROM airport WHERE airport_id = 1)
), l1 AS (
    SELECT DISTINCT e.dst AS airport_id FROM starts s JOIN edges e ON e.src = s.airport_id
), l2 AS (
    SELECT DISTINCT e.dst AS airport_id FROM l1 JOIN edges e ON e.src = l1.airport_id
), l3 AS (
    SELECT DISTINCT e.dst AS airport_id FROM l2 JOIN edges e ON e.src = l2.airport_id
), reached AS (
    SELECT airport_id, 1 AS legs FROM l1 UNION ALL SELECT airport_id, 2 FROM l2 UNION ALL SELECT airport_id, 3 FROM l3
)
SELECT airport_id, CAST(min(legs) AS INTEGER) AS min_legs FROM reached
WHERE airport_id NOT IN (SELECT airport_id FROM starts)
GROUP BY airport_id
