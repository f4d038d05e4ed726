-- uses: combined_student_sheet
SELECT sid, replace(name, '_grades', '') AS assessment, points
FROM combined_student_sheet UNPIVOT (points FOR name IN (COLUMNS('^(homework_\d+|exam_\d+|quiz_\d+_grades)$')))
