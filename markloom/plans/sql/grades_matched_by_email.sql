-- uses: clean_roster, quiz_rows, result_sheet
WITH takers AS (
    SELECT
        nullif(lower(upper(replace(regexp_replace(email, '[\s\v]', '', 'g'), 'ß', 'SS'))), '') AS email,
        coalesce(max(grade) FILTER (quiz_no = 1), 0) AS quiz_1_grades,
        coalesce(max(grade) FILTER (quiz_no = 2), 0) AS quiz_2_grades,
        coalesce(max(grade) FILTER (quiz_no = 3), 0) AS quiz_3_grades,
        coalesce(max(grade) FILTER (quiz_no = 4), 0) AS quiz_4_grades,
        coalesce(max(grade) FILTER (quiz_no = 5), 0) AS quiz_5_grades
    FROM quiz_rows
    GROUP BY 1
), sheet AS (
    SELECT * REPLACE (nullif(lower(upper(replace(regexp_replace(sid, '[\s\v]', '', 'g'), 'ß', 'SS'))), '') AS sid)
    FROM hw_exam_grades
), pairs AS (
    SELECT DISTINCT
        sid, email,
        coalesce(COLUMNS('^(section_id|(homework|exam|quiz)_\d+(_max_points|_grades)?)$'), 0) AS '\1'
    FROM clean_roster JOIN sheet USING (sid) JOIN takers USING (email)
), lenient AS (
    SELECT
        sid,
        exam_1 / nullif(exam_1_max_points, 0) AS exam_1_score,
        exam_2 / nullif(exam_2_max_points, 0) AS exam_2_score,
        exam_3 / nullif(exam_3_max_points, 0) AS exam_3_score,
        list_sum([*COLUMNS('^homework_\d+$')]) AS sum_points,
        list_sum([*COLUMNS('^homework_\d+_max_points$')]) AS sum_max_points,
        if(sum_max_points = 0, 0, sum_points / sum_max_points) AS total_homework,
        total_homework / 10 AS average_homework,
        greatest(total_homework, average_homework) AS homework_score,
        (quiz_1_grades::DOUBLE + quiz_2_grades + quiz_3_grades + quiz_4_grades + quiz_5_grades) / 69 AS total_quizzes,
        (quiz_1_grades / 11 + quiz_2_grades / 15 + quiz_3_grades / 17 + quiz_4_grades / 14
            + quiz_5_grades / 12) / 5 AS average_quiz_scores,
        greatest(total_quizzes, average_quiz_scores) AS quiz_score,
        exam_1_score * 0.05e0 + exam_2_score * 0.1e0 + exam_3_score * 0.15e0
            + quiz_score * 0.3e0 + homework_score * 0.4e0 AS final_score,
        ceil(final_score * 100)::BIGINT AS ceiling_score,
        CASE WHEN ceiling_score >= 90 THEN 'A' WHEN ceiling_score >= 80 THEN 'B'
            WHEN ceiling_score >= 70 THEN 'C' WHEN ceiling_score >= 60 THEN 'D'
            WHEN ceiling_score < 60 THEN 'F' END AS final_grade
    FROM pairs
    QUALIFY count(*) OVER (PARTITION BY sid) = 1
)
SELECT l.sid, l.quiz_score, l.final_score, l.final_grade, s.final_grade AS strict_grade, s.sid IS NULL AS recovered
FROM lenient AS l
LEFT JOIN result_sheet AS s ON s.sid = l.sid
