-- uses: graded_students
WITH regraded AS (
    SELECT
        policy_name,
        final_grade AS current_grade,
        exam_1_score * (exam_1_pct / 100) + exam_2_score * (exam_2_pct / 100) + exam_3_score * (exam_3_pct / 100)
            + quiz_score * (quiz_pct / 100) + homework_score * (homework_pct / 100) AS score,
        CASE WHEN ceil(score * 100) >= a_min THEN 'A' WHEN ceil(score * 100) >= b_min THEN 'B'
            WHEN ceil(score * 100) >= c_min THEN 'C' WHEN ceil(score * 100) >= d_min THEN 'D'
            ELSE 'F' END AS policy_grade
    FROM graded_students
    JOIN grading_policies
        ON least(exam_1_pct, exam_2_pct, exam_3_pct, quiz_pct, homework_pct) >= 0
        AND exam_1_pct::BIGINT + exam_2_pct + exam_3_pct + quiz_pct + homework_pct = 100
)
SELECT policy_name, current_grade, policy_grade, count(*) AS n_students, avg(score) AS mean_policy_score
FROM regraded
GROUP BY ALL
