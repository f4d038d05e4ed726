-- uses: combined_student_sheet
WITH sums AS (
    SELECT
        *,
        list_sum([*COLUMNS('^homework_\d+$')]) AS earned,
        list_sum([*COLUMNS('^homework_\d+_max_points$')]) AS attainable,
        (quiz_1_grades::DOUBLE + quiz_2_grades + quiz_3_grades + quiz_4_grades + quiz_5_grades) / 69 AS by_points,
        (quiz_1_grades / 11 + quiz_2_grades / 15 + quiz_3_grades / 17 + quiz_4_grades / 14
            + quiz_5_grades / 12) / 5 AS by_quiz
    FROM combined_student_sheet
)
SELECT
    * EXCLUDE (earned, attainable, by_points, by_quiz),
    exam_1 / nullif(exam_1_max_points, 0) AS exam_1_score,
    exam_2 / nullif(exam_2_max_points, 0) AS exam_2_score,
    exam_3 / nullif(exam_3_max_points, 0) AS exam_3_score,
    if(attainable = 0, 0, earned / attainable) AS total_homework,
    total_homework / 10 AS average_homework,
    greatest(total_homework, average_homework) AS homework_score,
    greatest(by_points, by_quiz) AS quiz_score,
    by_points AS total_quizzes,
    by_quiz AS average_quiz_scores,
    exam_1_score * 0.05e0 + exam_2_score * 0.1e0 + exam_3_score * 0.15e0
        + quiz_score * 0.3e0 + homework_score * 0.4e0 AS final_score,
    ceil(final_score * 100)::BIGINT AS ceiling_score,
    CASE WHEN ceiling_score >= 90 THEN 'A' WHEN ceiling_score >= 80 THEN 'B'
        WHEN ceiling_score >= 70 THEN 'C' WHEN ceiling_score >= 60 THEN 'D'
        WHEN ceiling_score < 60 THEN 'F' END AS final_grade
FROM sums
