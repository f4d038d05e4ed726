-- uses: course_grades
SELECT
    course_folder,
    count(*) AS n_students,
    count(DISTINCT section_number) AS n_sections,
    count(*) FILTER (final_grade = 'A') AS n_a,
    count(*) FILTER (final_grade = 'B') AS n_b,
    count(*) FILTER (final_grade = 'C') AS n_c,
    count(*) FILTER (final_grade = 'D') AS n_d,
    count(*) FILTER (final_grade = 'F') AS n_f,
    count(*) FILTER (final_grade IS NULL) AS n_ungraded,
    avg(final_score) AS mean_score,
    median(final_score) AS median_score
FROM course_grades
GROUP BY course_folder
