-- uses: student_marks
SELECT
    assessment, count(*) AS n_students, avg(points) AS mean_points, max_points,
    mean_points / nullif(max_points, 0) AS share_of_max
FROM student_marks
LEFT JOIN assessments USING (assessment)
GROUP BY assessment, max_points
