-- uses: good_records
WITH records AS (
    SELECT
        *,
        regexp_replace(fields[list_position(names, 'NETID')], '[\s\v]', '', 'g') AS bare_netid,
        regexp_replace(fields[list_position(names, 'EMAIL_ADDRESS')], '[\s\v]', '', 'g') AS bare_email
    FROM good_records
    WHERE file_name = 'roster.csv'
)
SELECT
    course_folder, line_no,
    try_cast(regexp_extract(fields[list_position(names, 'ID')], '^\d{1,9}$') AS BIGINT) AS student_number,
    fields[list_position(names, 'NAME')] AS full_name,
    nullif(upper(replace(bare_netid, 'ß', 'SS')), '') AS netid,
    nullif(upper(replace(bare_email, 'ß', 'SS')), '') AS email,
    try_cast(regexp_extract(fields[list_position(names, 'SECTION')], '^\d{1,9}$') AS INT) AS section_number
FROM records
