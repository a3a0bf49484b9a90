-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
SELECT airline_id, count(*) AS feed_rows,
    count(*) FILTER (WHERE upper(regexp_replace(coalesce(codeshare, ''),
        '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g')) = 'Y') AS codeshare_rows,
    CAST(count(*) FILTER (WHERE upper(regexp_replace(coalesce(codeshare, ''),
        '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g')) = 'Y') AS DOUBLE)
        / CAST(count(*) AS DOUBLE) AS codeshare_fraction
FROM route_flagged WHERE valid GROUP BY airline_id
