-- uses: combined_student_sheet
SELECT DISTINCT
    correction_id, c.sid, target_column,
    CASE WHEN NOT EXISTS (FROM hw_exam_grades AS h WHERE lower(h.sid) = lower(c.sid) AND h.sid <> '')
            THEN 'unknown_student'
        WHEN target_column IN ('first_name', 'last_name') THEN 'name_change'
        WHEN s.sid IS NULL THEN 'ungraded_student'
        WHEN NOT regexp_full_match(target_column, 'homework_([1-9]|10)|exam_[1-3]') THEN 'unknown_target'
    END AS problem
FROM sheet_corrections AS c
LEFT JOIN combined_student_sheet AS s ON s.sid = lower(c.sid)
WHERE problem IS NOT NULL
