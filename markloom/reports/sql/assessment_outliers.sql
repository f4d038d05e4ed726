-- uses: student_marks
WITH fences AS (
    SELECT
        assessment,
        quantile_cont(points::DOUBLE, 0.25) AS p25,
        quantile_cont(points::DOUBLE, 0.75) AS p75,
        p25 - 1.5 * (p75 - p25) AS low,
        p75 + 1.5 * (p75 - p25) AS high
    FROM student_marks
    GROUP BY assessment
)
SELECT sid, assessment, points, if(points < low, 'low', 'high') AS side, if(points < low, low, high) AS fence
FROM student_marks
JOIN fences USING (assessment)
WHERE points < low OR points > high
