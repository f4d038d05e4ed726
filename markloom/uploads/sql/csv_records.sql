-- uses: csv_headers
SELECT
    course_folder, file_name, line_no,
    CASE WHEN fields IS NULL THEN 'bad_quoting' WHEN len(fields) < len(header) THEN 'short'
        WHEN len(fields) > len(header) THEN 'long' ELSE 'ok' END AS parse_status,
    CASE WHEN fields IS NOT NULL THEN list_resize(fields, len(header)) END AS field_values
FROM csv_lines
JOIN csv_headers USING (course_folder, file_name)
WHERE line_no > header_line_no
