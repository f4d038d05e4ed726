SELECT
    category,
    count(*) AS n_assessments,
    sum(max_points)::BIGINT AS total_max_points,
    map(list(assessment ORDER BY assessment), list(max_points ORDER BY assessment)) AS max_by_assessment,
    (SELECT sum(max_points)::BIGINT FROM assessments) AS course_max_points
FROM assessments
GROUP BY category
