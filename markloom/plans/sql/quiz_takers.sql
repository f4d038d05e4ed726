-- uses: quiz_attempts
SELECT
    email, first_name, last_name,
    coalesce(max(grade) FILTER (quiz_no = 1), 0) AS quiz_1_grades,
    coalesce(max(grade) FILTER (quiz_no = 2), 0) AS quiz_2_grades,
    coalesce(max(grade) FILTER (quiz_no = 3), 0) AS quiz_3_grades,
    coalesce(max(grade) FILTER (quiz_no = 4), 0) AS quiz_4_grades,
    coalesce(max(grade) FILTER (quiz_no = 5), 0) AS quiz_5_grades
FROM quiz_attempts
GROUP BY ALL
