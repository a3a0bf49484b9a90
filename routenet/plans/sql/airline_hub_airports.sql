-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
, per AS (
    SELECT airline_id, source_airport_id, count(*) AS n FROM route GROUP BY 1, 2
), ranked AS (
    SELECT *, sum(n) OVER (PARTITION BY airline_id) AS total,
        row_number() OVER (PARTITION BY airline_id ORDER BY n DESC, source_airport_id ASC) AS rk
    FROM per
)
SELECT airline_id, source_airport_id AS hub_airport_id, n AS hub_departures, CAST(total AS BIGINT) AS airline_routes,
    CAST(n AS DOUBLE) / CAST(total AS DOUBLE) AS hub_share
FROM ranked WHERE rk = 1
