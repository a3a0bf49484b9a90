-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
, used AS (
    SELECT country_name, 1 AS a, 0 AS l FROM airport_s WHERE country_name IS NOT NULL
    UNION ALL
    SELECT country_name, 0, 1 FROM airline_s WHERE country_name IS NOT NULL
)
SELECT country_name, CAST(sum(a) AS BIGINT) AS airport_rows, CAST(sum(l) AS BIGINT) AS airline_rows
FROM used WHERE country_name NOT IN (SELECT country_name FROM country WHERE country_name IS NOT NULL)
GROUP BY country_name
