-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
SELECT 'country.iso_code' AS constraint_name,
    (SELECT count(*) FROM (SELECT iso_code FROM country WHERE iso_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys
UNION ALL SELECT 'country.country_name',
    (SELECT count(*) FROM (SELECT country_name FROM country WHERE country_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'plane.plane_iata_code',
    (SELECT count(*) FROM (SELECT plane_iata_code FROM plane WHERE plane_iata_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'airport.airport_id',
    (SELECT count(*) FROM (SELECT airport_id FROM airport WHERE airport_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'airline.airline_id',
    (SELECT count(*) FROM (SELECT airline_id FROM airline WHERE airline_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'route.route_id',
    (SELECT count(*) FROM (SELECT route_id FROM route WHERE route_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'route_equipment.route_id+plane_iata_code',
    (SELECT count(*) FROM (SELECT route_id, plane_iata_code FROM route_equipment
        WHERE route_id IS NOT NULL AND plane_iata_code IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1))
