-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
SELECT r.airline_id,
    count(DISTINCT e.plane_iata_code) AS plane_types,
    CAST(count(DISTINCT CASE WHEN NOT EXISTS (SELECT 1 FROM route_equipment x WHERE x.route_id = r.route_id)
        THEN r.route_id END) AS BIGINT) AS routes_without_equipment
FROM route r LEFT JOIN route_equipment e ON r.route_id = e.route_id
GROUP BY r.airline_id
