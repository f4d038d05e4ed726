-- uses: graded_students
WITH boxes AS (
    SELECT
        final_grade,
        quantile_cont(final_score, 0.25) AS p25,
        quantile_cont(final_score, 0.5) AS p50,
        quantile_cont(final_score, 0.75) AS p75
    FROM graded_students
    GROUP BY final_grade
), placed AS (
    SELECT *, final_score BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25) AS inside
    FROM graded_students JOIN boxes USING (final_grade)
)
SELECT
    final_grade, count(*) AS n_students, p25, p50, p75,
    min(final_score) FILTER (inside) AS whisker_low,
    max(final_score) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM placed
GROUP BY ALL
