SELECT
    sid,
    coalesce(exam_1, 0) / nullif(exam_1_max_points, 0) AS exam_1_score,
    coalesce(exam_2, 0) / nullif(exam_2_max_points, 0) AS exam_2_score,
    coalesce(exam_3, 0) / nullif(exam_3_max_points, 0) AS exam_3_score
FROM hw_exam_grades
