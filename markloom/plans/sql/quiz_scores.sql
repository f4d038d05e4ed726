-- uses: quiz_takers
SELECT
    email, first_name, last_name,
    (quiz_1_grades::DOUBLE + quiz_2_grades + quiz_3_grades + quiz_4_grades + quiz_5_grades) / 69 AS total_quizzes,
    (quiz_1_grades / 11 + quiz_2_grades / 15 + quiz_3_grades / 17 + quiz_4_grades / 14
        + quiz_5_grades / 12) / 5 AS average_quiz_scores,
    greatest(total_quizzes, average_quiz_scores) AS quiz_score
FROM quiz_takers
