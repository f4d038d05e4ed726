-- uses: csv_lines
SELECT
    course_folder, file_name, line_no AS header_line_no, fields AS header,
    [replace(upper(replace(coalesce(field, ''), 'ß', 'SS')), ' ', '_') FOR field IN fields] AS names
FROM csv_lines
QUALIFY line_no = min(line_no) OVER (PARTITION BY course_folder, file_name) AND fields IS NOT NULL
