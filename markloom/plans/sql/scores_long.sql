-- uses: sheet_cells
SELECT
    sid, assessment, category, points, c.max_points, submitted_at,
    a.max_points AS official_max,
    points / nullif(a.max_points, 0) AS ratio
FROM sheet_cells AS c
LEFT JOIN assessments AS a USING (assessment)
