-- uses: graded_students
SELECT
    section_id,
    (row_number() OVER (PARTITION BY section_id ORDER BY final_score DESC, sid))::INT AS place,
    sid, final_score, final_grade,
    count(*) OVER (PARTITION BY section_id) AS section_size
FROM graded_students
QUALIFY place <= 3
