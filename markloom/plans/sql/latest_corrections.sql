SELECT lower(sid) AS sid, target_column, correction_id, new_points, new_text, changed_at
FROM sheet_corrections
WHERE sid <> ''
QUALIFY row_number() OVER (
    PARTITION BY lower(sid), target_column ORDER BY changed_at DESC, correction_id DESC
) = 1
