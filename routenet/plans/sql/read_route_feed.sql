-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
SELECT feed_row,
    CASE WHEN airline_code IN (chr(92) || 'N', '') THEN NULL ELSE airline_code END AS airline_code,
    CASE WHEN airline_id IN (chr(92) || 'N', '') THEN NULL ELSE airline_id END AS airline_id,
    CASE WHEN source_airport_code IN (chr(92) || 'N', '') THEN NULL ELSE source_airport_code END AS source_airport_code,
    CASE WHEN source_airport_id IN (chr(92) || 'N', '') THEN NULL ELSE source_airport_id END AS source_airport_id,
    CASE WHEN destination_airport_code IN (chr(92) || 'N', '') THEN NULL ELSE destination_airport_code END AS destination_airport_code,
    CASE WHEN destination_airport_id IN (chr(92) || 'N', '') THEN NULL ELSE destination_airport_id END AS destination_airport_id,
    CASE WHEN codeshare IN (chr(92) || 'N', '') THEN NULL ELSE codeshare END AS codeshare,
    CASE WHEN stops IN (chr(92) || 'N', '') THEN NULL ELSE stops END AS stops,
    CASE WHEN equipment IN (chr(92) || 'N', '') THEN NULL ELSE equipment END AS equipment
FROM route_feed
