-- uses: result_sheet
SELECT sid, first_name, last_name, email, section_id, final_score, ceiling_score
FROM result_sheet
WHERE final_grade = 'F'
