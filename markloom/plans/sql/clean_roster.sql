-- Every roster row with its keys as they are matched. DuckDB does not upper-case ß to SS by itself.
SELECT
    nullif(lower(upper(replace(regexp_replace(netid, '[\s\v]', '', 'g'), 'ß', 'SS'))), '') AS sid,
    nullif(lower(upper(replace(regexp_replace(email_address, '[\s\v]', '', 'g'), 'ß', 'SS'))), '') AS email,
    section_id
FROM roster
