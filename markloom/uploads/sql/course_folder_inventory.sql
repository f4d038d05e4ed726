WITH files AS (
    SELECT *, try_cast(regexp_extract(file_name, '^quiz_([1-9]\d{0,2})_grades\.csv$', 1) AS INT) AS quiz_no
    FROM course_files
), folders AS (
    SELECT
        course_folder,
        count(*) AS n_files,
        sum(strlen(csv_text))::BIGINT AS n_bytes,
        bool_or(file_name = 'roster.csv') AS has_roster,
        bool_or(file_name = 'hw_exam_grades.csv') AS has_sheet,
        coalesce(list(quiz_no ORDER BY quiz_no) FILTER (quiz_no IS NOT NULL), []) AS quiz_numbers,
        coalesce(list(file_name ORDER BY file_name) FILTER (
            quiz_no IS NULL AND file_name NOT IN ('roster.csv', 'hw_exam_grades.csv')
        ), []) AS other_files
    FROM files
    GROUP BY course_folder
)
SELECT
    * EXCLUDE (other_files),
    [n FOR n IN [1, 2, 3, 4, 5] IF NOT list_contains(quiz_numbers, n)] AS missing_quizzes,
    other_files,
    has_roster AND has_sheet AND len(missing_quizzes) = 0 AS is_complete
FROM folders
