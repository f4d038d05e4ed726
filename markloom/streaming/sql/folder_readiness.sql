WITH required (names) AS (
    VALUES ([
        'hw_exam_grades.csv', 'quiz_1_grades.csv', 'quiz_2_grades.csv', 'quiz_3_grades.csv', 'quiz_4_grades.csv',
        'quiz_5_grades.csv', 'roster.csv'
    ])
), folders AS (
    SELECT
        course_folder, names,
        min(modified_at) AS first_upload_at,
        list(file_name) AS present,
        max(modified_at) FILTER (list_contains(names, file_name)) AS last_required_at
    FROM course_files, required
    GROUP BY ALL
)
SELECT
    course_folder, first_upload_at,
    [name FOR name IN names IF NOT list_contains(present, name)] AS missing_files,
    if(len(missing_files) = 0, last_required_at, NULL) AS ready_at
FROM folders
