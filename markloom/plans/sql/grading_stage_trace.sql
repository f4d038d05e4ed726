-- uses: graded_students
SELECT 1 AS stage_no, 'roster_read' AS stage_name, count(*) AS n_rows FROM roster
UNION ALL SELECT 2, 'sheet_read', count(*) FROM hw_exam_grades
UNION ALL SELECT 3, 'quizzes_read', count(*) FROM quiz_rows
UNION ALL SELECT 4, 'quizzes_merged', count(*) FROM quiz_takers
UNION ALL SELECT 5, 'roster_joined', count(*) FROM roster_sheet_join
UNION ALL SELECT 6, 'quizzes_joined', count(*) FROM matched_pairs
UNION ALL SELECT 7, 'repeats_removed', count(*) FROM (SELECT DISTINCT * FROM matched_pairs)
UNION ALL SELECT 8, 'combined', count(*) FROM combined_student_sheet
UNION ALL SELECT 9, 'graded', count(*) FROM graded_students
