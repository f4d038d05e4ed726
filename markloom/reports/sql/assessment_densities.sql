-- uses: student_marks
WITH settings AS (
    SELECT
        assessment,
        count(*) AS n,
        stddev_samp(points) * pow(n, -0.2) AS h,
        min(points) - 3 * h AS low,
        max(points) + 3 * h AS high
    FROM student_marks
    WHERE assessment NOT LIKE 'exam%'
    GROUP BY assessment
    HAVING min(points) < max(points)
), grid AS (
    SELECT assessment, n, h, i::INT AS point_no, low + i * (high - low) / 199 AS x
    FROM settings, range(200) AS points(i)
), curves AS (
    SELECT assessment, point_no, x, sum(exp(-pow((x - points) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS height
    FROM grid JOIN student_marks USING (assessment)
    GROUP BY assessment, point_no, x, n, h
)
SELECT
    assessment, point_no, x,
    if(height < 1e-12, 0, height) AS density,
    x BETWEEN 0 AND if(assessment LIKE 'quiz%', 20, 100) AS in_view,
    max_points
FROM curves
LEFT JOIN assessments USING (assessment)
