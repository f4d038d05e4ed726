-- uses: graded_students, final_score_box_by_grade
WITH fences AS (
    SELECT final_grade, p25 - 1.5 * (p75 - p25) AS low, p75 + 1.5 * (p75 - p25) AS high
    FROM final_score_box_by_grade
)
SELECT
    sid, final_grade, final_score,
    if(final_score < low, 'low', 'high') AS side,
    if(final_score < low, low, high) AS fence
FROM graded_students
JOIN fences USING (final_grade)
WHERE final_score < low OR final_score > high
