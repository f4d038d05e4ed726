-- uses: result_sheet, student_marks
WITH items AS (
    SELECT sid, assessment AS item_name, points::DOUBLE AS item_value FROM student_marks
    UNION ALL
    SELECT sid, 'final_score', final_score FROM result_sheet
)
SELECT
    sid, item_name, section_id, item_value,
    avg(item_value) OVER (PARTITION BY item_name, section_id) AS section_mean,
    if(item_value IS NULL, NULL, rank() OVER (PARTITION BY item_name, section_id ORDER BY item_value DESC NULLS LAST))
        AS section_rank,
    if(item_value IS NULL, NULL, rank() OVER (PARTITION BY item_name ORDER BY item_value DESC NULLS LAST))
        AS cohort_rank,
    count(item_value) OVER (PARTITION BY item_name) AS cohort_size
FROM items JOIN result_sheet USING (sid)
