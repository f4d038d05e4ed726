-- uses: good_records
WITH header_fields AS (
    SELECT course_folder, file_name, generate_subscripts(header, 1)::INT AS field_no, unnest(header) AS header_text
    FROM csv_headers
), cells AS (
    SELECT
        course_folder, file_name, field_no, header_text, line_no,
        fields[field_no] AS cell,
        regexp_full_match(cell, '-?\d+') AS whole
    FROM header_fields LEFT JOIN good_records USING (course_folder, file_name)
)
SELECT
    course_folder, file_name, field_no, header_text,
    CASE
        WHEN bool_and(whole AND try_cast(cell AS INT) IS NOT NULL) FILTER (cell IS NOT NULL) THEN 'int'
        WHEN bool_and(whole AND try_cast(cell AS BIGINT) IS NOT NULL) FILTER (cell IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '-?\d+(\.\d+)?')) THEN 'double'
        WHEN bool_and(try_cast(cell[:10] AS DATE) IS NOT NULL AND regexp_full_match(
            cell, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d ?[+-]((0\d|1[0-7]):?[0-5]\d|18:?00)'
        )) FILTER (cell IS NOT NULL) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS n_values,
    count(line_no) - count(cell) AS n_nulls
FROM cells
GROUP BY ALL
