-- uses: graded_students
SELECT
    section_id,
    count(*) AS n_students,
    avg(final_score) AS mean_score,
    stddev_samp(final_score) AS stddev_score,
    median(final_score) AS median_score,
    avg((final_grade <> 'F')::INT) AS pass_rate,
    if(max(quiz_score) - min(quiz_score) < 1e-9, NULL, regr_slope(final_score, quiz_score)) AS quiz_slope,
    (SELECT avg(final_score) FROM graded_students) AS cohort_mean_score
FROM graded_students
GROUP BY section_id
