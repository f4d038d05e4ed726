-- One row per sheet row and homework or exam.
SELECT sid, assessment, points, max_points, submitted_at
FROM hw_exam_grades UNPIVOT INCLUDE NULLS ((points, max_points, submitted_at) FOR assessment IN (
    (homework_1, homework_1_max_points, homework_1_submission_time) AS homework_1,
    (homework_2, homework_2_max_points, homework_2_submission_time) AS homework_2,
    (homework_3, homework_3_max_points, homework_3_submission_time) AS homework_3,
    (homework_4, homework_4_max_points, homework_4_submission_time) AS homework_4,
    (homework_5, homework_5_max_points, homework_5_submission_time) AS homework_5,
    (homework_6, homework_6_max_points, homework_6_submission_time) AS homework_6,
    (homework_7, homework_7_max_points, homework_7_submission_time) AS homework_7,
    (homework_8, homework_8_max_points, homework_8_submission_time) AS homework_8,
    (homework_9, homework_9_max_points, homework_9_submission_time) AS homework_9,
    (homework_10, homework_10_max_points, homework_10_submission_time) AS homework_10,
    (exam_1, exam_1_max_points, exam_1_submission_time) AS exam_1,
    (exam_2, exam_2_max_points, exam_2_submission_time) AS exam_2,
    (exam_3, exam_3_max_points, exam_3_submission_time) AS exam_3
))
