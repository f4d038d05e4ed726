SELECT row_number() OVER (ORDER BY first_name NULLS LAST, last_name NULLS LAST, sid NULLS LAST) AS row_no, *
FROM (
    SELECT nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name, nullif(sid, '') AS sid
    FROM hw_exam_grades
)
