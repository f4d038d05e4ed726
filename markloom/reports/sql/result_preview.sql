-- uses: result_sheet
SELECT
    (row_number() OVER (ORDER BY sid))::INT AS row_no,
    sid, first_name, last_name, section_id, final_score, ceiling_score, final_grade
FROM result_sheet
QUALIFY row_no <= 20
