-- uses: result_sheet
SELECT sid, section_id, quiz_score, final_score, ceiling_score, final_grade FROM result_sheet
