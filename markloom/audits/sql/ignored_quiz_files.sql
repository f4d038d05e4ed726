-- uses: csv_records
WITH files AS (
    SELECT 'quiz_grades' AS source_table, '' AS course_folder, file_name, count(*) AS n_rows
    FROM quiz_grades
    GROUP BY file_name
    UNION ALL
    SELECT 'course_files', course_folder, file_name, count(line_no)
    FROM course_files LEFT JOIN csv_records USING (course_folder, file_name)
    GROUP BY course_folder, file_name
)
SELECT
    source_table, course_folder, file_name,
    CASE WHEN regexp_full_match(file_name, 'quiz_[1-9][0-9]{0,2}_grades\.csv') THEN 'extra_quiz'
        WHEN regexp_full_match(file_name, '(?s)quiz_.*_grades\.csv') THEN 'loose_name'
        ELSE 'other_name' END AS name_kind,
    n_rows
FROM files
WHERE regexp_matches(file_name, '[qQ][uU][iI][zZ]') AND NOT regexp_full_match(file_name, 'quiz_[1-5]_grades\.csv')
