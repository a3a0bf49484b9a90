-- Continues the WITH list of clean_tables.sql, which defines the curated tables.
, preset AS (
    SELECT feed_row,
        NULLIF(regexp_replace(CASE WHEN name IN (chr(92) || 'N', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE name END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '') AS name,
        upper(NULLIF(regexp_replace(CASE WHEN iso_code IN (chr(92) || 'N', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE iso_code END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$', '', 'g'), '')) AS iso_code
    FROM country_feed
)
SELECT iso_code, name AS country_name FROM preset
WHERE iso_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY iso_code ORDER BY feed_row) = 1
