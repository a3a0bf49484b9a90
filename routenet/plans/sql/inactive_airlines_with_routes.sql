-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
SELECT al.airline_id, al.airline_name, al.active, count(*) AS route_count
FROM airline al JOIN route r ON r.airline_id = al.airline_id
WHERE al.active IS DISTINCT FROM 'Y'
GROUP BY 1, 2, 3
