-- uses: sheet_cells, due_times
WITH cells AS (
    SELECT assessment, max_points AS sheet_max, count(*) OVER (PARTITION BY assessment, max_points) AS frequency
    FROM sheet_cells
)
SELECT
    assessment,
    max_points AS official_max,
    count(frequency) - count(sheet_max) AS n_missing,
    count(sheet_max) FILTER (sheet_max IS DISTINCT FROM max_points) AS n_differing,
    count(DISTINCT sheet_max) AS n_distinct,
    first(sheet_max ORDER BY frequency DESC, sheet_max) FILTER (sheet_max IS NOT NULL) AS usual_max,
    min(sheet_max) AS lowest_max,
    max(sheet_max) AS highest_max
FROM due_times
LEFT JOIN assessments USING (assessment)
LEFT JOIN cells USING (assessment)
GROUP BY ALL
