-- uses: final_on_quiz_regression
WITH line AS (
    SELECT
        slope, intercept, n_students AS n,
        min(quiz_score) AS low, max(quiz_score) AS high, avg(quiz_score) AS mean,
        regr_sxx(final_score, quiz_score) AS sxx,
        sum(pow(final_score - intercept - slope * quiz_score, 2)) AS squared_residuals
    FROM graded_students
    JOIN final_on_quiz_regression ON slope IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT
        i::INT AS point_no,
        low + i * (high - low) / 99 AS x,
        intercept + slope * x AS fitted,
        1.959964 * sqrt(squared_residuals / nullif(n - 2, 0)) * sqrt(1 / n + pow(x - mean, 2) / sxx) AS reach
    FROM line, range(100) AS points(i)
)
SELECT point_no, x, fitted, fitted - reach AS band_low, fitted + reach AS band_high
FROM grid
