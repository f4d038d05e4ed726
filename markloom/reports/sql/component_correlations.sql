-- uses: result_sheet
WITH names (name) AS (
    VALUES ('homework_score'), ('quiz_score'), ('exam_1_score'), ('exam_2_score'), ('exam_3_score'), ('final_score')
), scores AS (
    SELECT sid, name, score
    FROM result_sheet
    UNPIVOT (score FOR name IN (homework_score, quiz_score, exam_1_score, exam_2_score, exam_3_score, final_score))
), figures AS (
    SELECT
        a.name AS name_a, b.name AS name_b, count(*) AS n,
        if(count(DISTINCT a.score) > 1 AND count(DISTINCT b.score) > 1, corr(a.score, b.score), NULL) AS correlation
    FROM scores AS a JOIN scores AS b USING (sid)
    GROUP BY ALL
)
SELECT a.name AS score_a, b.name AS score_b, coalesce(n, 0) AS n_students, correlation
FROM names AS a
JOIN names AS b ON true
LEFT JOIN figures ON name_a = a.name AND name_b = b.name
