-- uses: clean_roster, due_times
SELECT DISTINCT sid, assessment, max_points, due_at
FROM due_times
LEFT JOIN assessments USING (assessment)
JOIN clean_roster ON sid IS NOT NULL
