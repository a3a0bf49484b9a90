-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
SELECT type, count(*) AS count FROM airport_s
GROUP BY type ORDER BY count DESC, type ASC NULLS FIRST
