-- uses: latest_corrections, result_sheet
WITH changes AS (
    SELECT sid, map(list(target_column), list(coalesce(new_points, 0))) AS cells
    FROM latest_corrections
    WHERE regexp_full_match(target_column, 'homework_([1-9]|10)|exam_[1-3]')
    GROUP BY sid
), corrected AS (
    SELECT * REPLACE (
        coalesce(cells['homework_1'], homework_1) AS homework_1,
        coalesce(cells['homework_2'], homework_2) AS homework_2,
        coalesce(cells['homework_3'], homework_3) AS homework_3,
        coalesce(cells['homework_4'], homework_4) AS homework_4,
        coalesce(cells['homework_5'], homework_5) AS homework_5,
        coalesce(cells['homework_6'], homework_6) AS homework_6,
        coalesce(cells['homework_7'], homework_7) AS homework_7,
        coalesce(cells['homework_8'], homework_8) AS homework_8,
        coalesce(cells['homework_9'], homework_9) AS homework_9,
        coalesce(cells['homework_10'], homework_10) AS homework_10,
        coalesce(cells['exam_1'], exam_1) AS exam_1,
        coalesce(cells['exam_2'], exam_2) AS exam_2,
        coalesce(cells['exam_3'], exam_3) AS exam_3
    )
    FROM combined_student_sheet LEFT JOIN changes USING (sid)
), rescored AS (
    SELECT
        sid, section_id,
        coalesce(cardinality(cells), 0)::INT AS n_corrected_cells,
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
    FROM corrected
)
SELECT
    sid, r.section_id, r.final_score, r.ceiling_score, r.final_grade,
    earlier.final_grade AS previous_grade,
    n_corrected_cells
FROM rescored AS r
JOIN result_sheet AS earlier USING (sid)
