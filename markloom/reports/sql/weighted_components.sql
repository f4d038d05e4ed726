-- uses: result_sheet
WITH parts (sid, component_no, component, contribution) AS (
    SELECT sid, 1, 'homework', homework_score * 0.4e0 FROM result_sheet
    UNION ALL SELECT sid, 2, 'quiz', quiz_score * 0.3e0 FROM result_sheet
    UNION ALL SELECT sid, 3, 'exam_1', exam_1_score * 0.05e0 FROM result_sheet
    UNION ALL SELECT sid, 4, 'exam_2', exam_2_score * 0.1e0 FROM result_sheet
    UNION ALL SELECT sid, 5, 'exam_3', exam_3_score * 0.15e0 FROM result_sheet
)
SELECT
    *,
    coalesce(sum(contribution) OVER (
        PARTITION BY sid ORDER BY component_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS stack_base,
    stack_base + coalesce(contribution, 0) AS stack_top
FROM parts
