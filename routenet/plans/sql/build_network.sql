-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
SELECT 'country' AS name, count(*) AS row_count FROM country
UNION ALL SELECT 'airport', count(*) FROM airport
UNION ALL SELECT 'airline', count(*) FROM airline
UNION ALL SELECT 'plane', count(*) FROM plane
UNION ALL SELECT 'route', count(*) FROM route
UNION ALL SELECT 'route_equipment', count(*) FROM route_equipment
UNION ALL SELECT 'unmatched_airport_countries', count(*) FROM unmatched_airport_countries
UNION ALL SELECT 'unmatched_airline_countries', count(*) FROM unmatched_airline_countries
UNION ALL SELECT 'rejected_routes', count(*) FROM rejected_routes
UNION ALL SELECT 'unmatched_equipment_codes', count(*) FROM unmatched_equipment_codes
