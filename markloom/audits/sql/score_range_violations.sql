-- uses: sheet_cells, quiz_rows
SELECT
    *,
    CASE WHEN max_points IS NULL OR max_points <= 0 THEN 'bad_maximum' WHEN points < 0 THEN 'negative'
        WHEN points > max_points THEN 'above_maximum' END AS problem
FROM (
    SELECT sid AS student_key, assessment, points, max_points FROM sheet_cells
    UNION ALL
    SELECT email, 'quiz_' || quiz_no, grade, [11, 15, 17, 14, 12][quiz_no] FROM quiz_rows
)
WHERE problem IS NOT NULL
