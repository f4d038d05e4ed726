-- uses: result_sheet
SELECT * FROM result_sheet WHERE final_score IS NOT NULL
