-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
, edges AS (
    SELECT DISTINCT source_airport_id AS src, destination_airport_id AS dst FROM route
    WHERE source_airport_id <> destination_airport_id
), inb AS (SELECT dst AS airport_id, count(*) AS n FROM edges GROUP BY 1
), outb AS (SELECT src AS airport_id, count(*) AS n FROM edges GROUP BY 1
), pairs AS (
    SELECT i.dst AS s, count(*) AS n FROM edges i JOIN edges o ON i.dst = o.src AND i.src <> o.dst GROUP BY 1
)
SELECT a.airport_id, CAST(coalesce(inb.n, 0) AS BIGINT) AS inbound_airports,
    CAST(coalesce(outb.n, 0) AS BIGINT) AS outbound_airports, CAST(coalesce(pairs.n, 0) AS BIGINT) AS transfer_pairs
FROM airport a LEFT JOIN inb ON a.airport_id = inb.airport_id LEFT JOIN outb ON a.airport_id = outb.airport_id
LEFT JOIN pairs ON a.airport_id = pairs.s
