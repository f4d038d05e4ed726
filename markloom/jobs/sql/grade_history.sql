-- uses: result_sheet, student_marks
WITH changes AS (
    SELECT lower(sid) AS sid, target_column AS assessment, changed_at, correction_id, coalesce(new_points, 0) AS points
    FROM sheet_corrections
), instants AS (
    SELECT DISTINCT sid, changed_at AS valid_from FROM changes
    UNION ALL
    SELECT sid, NULL FROM result_sheet
), cells AS (
    SELECT
        i.sid, valid_from, m.assessment,
        coalesce(first(c.points ORDER BY changed_at DESC, correction_id DESC), any_value(m.points)) AS points
    FROM instants AS i
    JOIN student_marks AS m ON m.sid = i.sid AND m.assessment NOT LIKE 'quiz%'
    LEFT JOIN changes AS c ON c.sid = i.sid AND c.assessment = m.assessment AND changed_at <= valid_from
    GROUP BY i.sid, valid_from, m.assessment
), compared AS (
    SELECT *, points <> lag(points) OVER (PARTITION BY sid, assessment ORDER BY valid_from NULLS FIRST) AS changed
    FROM cells
), versions AS (
    SELECT
        sid, valid_from,
        coalesce(list(assessment ORDER BY assessment) FILTER (changed), []) AS changed_cells,
        sum(points) FILTER (assessment LIKE 'homework%') AS earned,
        list(points ORDER BY assessment) FILTER (assessment LIKE 'exam%') AS exams
    FROM compared
    GROUP BY sid, valid_from
    HAVING valid_from IS NULL OR bool_or(changed)
), scored AS (
    SELECT
        sid, valid_from, changed_cells,
        coalesce(earned / nullif(list_sum([*COLUMNS('^homework_\d+_max_points$')]), 0), 0) AS total,
        exams[1] / nullif(exam_1_max_points, 0) * 0.05e0 + exams[2] / nullif(exam_2_max_points, 0) * 0.1e0
            + exams[3] / nullif(exam_3_max_points, 0) * 0.15e0
            + quiz_score * 0.3e0 + greatest(total, total / 10) * 0.4e0 AS score,
        ceil(score * 100) AS percentage
    FROM versions JOIN result_sheet USING (sid)
)
SELECT
    sid, row_number() OVER in_time - 1 AS version_no, valid_from, lead(valid_from) OVER in_time AS valid_to,
    changed_cells, score AS final_score,
    CASE WHEN percentage >= 90 THEN 'A' WHEN percentage >= 80 THEN 'B' WHEN percentage >= 70 THEN 'C'
        WHEN percentage >= 60 THEN 'D' WHEN percentage < 60 THEN 'F' END AS final_grade
FROM scored
WINDOW in_time AS (PARTITION BY sid ORDER BY valid_from NULLS FIRST)
