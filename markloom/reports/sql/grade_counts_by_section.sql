-- uses: graded_students
SELECT final_grade, section_id, count(*) AS n_students
FROM graded_students
GROUP BY ALL
