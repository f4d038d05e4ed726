-- uses: graded_students
SELECT
    sid, section_id, final_score, final_grade,
    if(ceiling_score = lowest, 'lifted_by_rounding', 'one_point_short') AS situation,
    if(ceiling_score = lowest, worse, better) AS neighbouring_grade
FROM graded_students
JOIN (VALUES (90, 'A', 'B'), (80, 'B', 'C'), (70, 'C', 'D'), (60, 'D', 'F')) AS edges (lowest, better, worse)
    ON ceiling_score = lowest - 1 OR (ceiling_score = lowest AND final_score * 100 < lowest)
