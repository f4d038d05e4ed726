-- uses: graded_students
SELECT final_grade, section_id, avg(final_score) AS mean_final_score
FROM graded_students
GROUP BY ALL
