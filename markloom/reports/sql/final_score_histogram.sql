-- uses: graded_students
WITH span AS (
    SELECT
        if(min(final_score) = max(final_score), 0.5e0, 0) AS widening,
        min(final_score) - widening AS low,
        (max(final_score) + widening - low) / 20 AS width
    FROM graded_students
), binned AS (
    SELECT least(floor((final_score - low) / width) + 1, 20) AS bin FROM graded_students, span
)
SELECT
    n::INT AS bin_no,
    low + (n - 1) * width AS bin_low,
    low + n * width AS bin_high,
    (SELECT count(*) FROM binned WHERE bin = n) AS n_students
FROM span, range(1, 21) AS bins(n)
WHERE low IS NOT NULL
