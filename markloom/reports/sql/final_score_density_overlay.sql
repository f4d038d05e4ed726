-- uses: graded_students
WITH settings AS (
    SELECT count(*) AS n, min(final_score) AS low, max(final_score) AS high, stddev_samp(final_score) * pow(n, -0.2) AS h
    FROM graded_students
), curve AS (
    SELECT
        i::INT AS point_no,
        low + i * (high - low) / 199 AS x,
        h AS bandwidth,
        sum(exp(-pow((low + i * (high - low) / 199 - final_score) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS height,
        n * (high - low) / 20 AS scale
    FROM settings, range(200) AS points(i), graded_students
    WHERE low < high
    GROUP BY i, n, low, high, h
)
SELECT point_no, x, bandwidth, if(height < 1e-12, 0, height) AS density, density * scale AS scaled_count
FROM curve
