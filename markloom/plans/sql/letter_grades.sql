-- uses: result_sheet
SELECT
    sid, section_id, exam_1_score, exam_2_score, exam_3_score, homework_score, quiz_score,
    final_score, ceiling_score, final_grade
FROM result_sheet
