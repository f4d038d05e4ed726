-- uses: quiz_attempts
WITH best AS (
    SELECT email, first_name, last_name, quiz_no, [11, 15, 17, 14, 12][quiz_no] AS top, max(grade)::BIGINT AS grade
    FROM quiz_attempts
    WHERE grade IS NOT NULL
    GROUP BY ALL
)
SELECT
    a.quiz_no AS quiz_a, b.quiz_no AS quiz_b, count(*) AS n_students,
    avg(a.grade / a.top) AS mean_ratio_a,
    avg(b.grade / b.top) AS mean_ratio_b,
    count(*) FILTER (a.grade * b.top > b.grade * a.top) AS n_better_a,
    count(*) FILTER (a.grade * b.top < b.grade * a.top) AS n_better_b,
    count(*) FILTER (a.grade * b.top = b.grade * a.top) AS n_equal,
    if(count(DISTINCT a.grade) > 1 AND count(DISTINCT b.grade) > 1, corr(a.grade, b.grade), NULL) AS correlation
FROM best AS a
JOIN best AS b USING (email, first_name, last_name)
WHERE a.quiz_no < b.quiz_no
GROUP BY ALL
