-- uses: result_sheet
WITH figures AS (
    SELECT
        sid, final_grade,
        list_sum([*COLUMNS('^homework_\d+$')]) AS earned,
        list_sum([*COLUMNS('^homework_\d+_max_points$')]) AS attainable,
        list_sum([*COLUMNS('^quiz_\d+_grades$')]) AS quiz_points,
        [
            exam_1_score, exam_2_score, exam_3_score, earned, attainable, total_homework, average_homework,
            homework_score, quiz_points, total_quizzes, average_quiz_scores, quiz_score, final_score, ceiling_score
        ]::DOUBLE[] AS results
    FROM result_sheet
), steps AS (
    SELECT unnest(range(1, 16))::INT AS step_no, unnest([
        'exam_1_score', 'exam_2_score', 'exam_3_score', 'sum_homework_points', 'sum_homework_max', 'total_homework',
        'average_homework', 'homework_score', 'sum_quiz_points', 'total_quizzes', 'average_quiz_scores', 'quiz_score',
        'final_score', 'ceiling_score', 'final_grade'
    ]) AS step_name
)
SELECT sid, step_no, step_name, results[step_no] AS step_value, if(step_no = 15, final_grade, NULL) AS step_text
FROM figures, steps
