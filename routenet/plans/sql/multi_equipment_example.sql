-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
SELECT route_id, plane_iata_code FROM route_equipment
WHERE route_id = (SELECT min(route_id) FROM route_numbered WHERE contains(coalesce(equipment, ''), ' '))
