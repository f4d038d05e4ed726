-- uses: csv_lines
SELECT course_folder, file_name, line_no, line FROM csv_lines WHERE fields IS NULL
