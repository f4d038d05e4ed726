-- uses: student_marks
WITH boxes AS (
    SELECT
        assessment,
        quantile_cont(points::DOUBLE, 0.25) AS p25,
        quantile_cont(points::DOUBLE, 0.5) AS p50,
        quantile_cont(points::DOUBLE, 0.75) AS p75
    FROM student_marks
    GROUP BY assessment
), placed AS (
    SELECT *, points::DOUBLE BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25) AS inside
    FROM student_marks JOIN boxes USING (assessment)
)
SELECT
    assessment, count(*) AS n_students, p25, p50, p75,
    min(points::DOUBLE) FILTER (inside) AS whisker_low,
    max(points::DOUBLE) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers,
    max_points
FROM placed
LEFT JOIN assessments USING (assessment)
GROUP BY ALL
