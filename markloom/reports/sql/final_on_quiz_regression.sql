-- uses: graded_students
SELECT
    count(*) AS n_students,
    if(count(DISTINCT quiz_score) > 1, regr_slope(final_score, quiz_score), NULL) AS slope,
    avg(final_score) - slope * avg(quiz_score) AS intercept,
    if(slope IS NOT NULL AND count(DISTINCT final_score) > 1, regr_r2(final_score, quiz_score), NULL) AS r_squared
FROM graded_students
