-- uses: graded_students
SELECT
    (SELECT count(*) FROM result_sheet) AS n_students,
    count(*) AS n_graded,
    count(DISTINCT section_id) AS n_sections,
    avg(final_score) AS mean_score,
    stddev_samp(final_score) AS stddev_score,
    min(final_score) AS min_score,
    max(final_score) AS max_score,
    avg((final_grade <> 'F')::INT) AS pass_rate
FROM graded_students
