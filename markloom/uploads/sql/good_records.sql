-- uses: csv_headers
SELECT course_folder, file_name, line_no, names, fields
FROM csv_lines
JOIN csv_headers USING (course_folder, file_name)
WHERE line_no > header_line_no AND fields IS NOT NULL
