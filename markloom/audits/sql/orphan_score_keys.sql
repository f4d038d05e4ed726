-- uses: clean_roster
WITH used (source_name, key_value) AS (
    SELECT 'sheet', lower(sid) FROM hw_exam_grades UNION ALL SELECT 'quiz', lower(email) FROM quiz_grades
), known (source_name, key_value) AS (
    SELECT 'sheet', sid FROM clean_roster UNION SELECT 'quiz', email FROM clean_roster
), orphans AS (
    SELECT source_name, key_value, count(*) AS n_rows
    FROM used ANTI JOIN known USING (source_name, key_value)
    WHERE key_value <> ''
    GROUP BY ALL
)
SELECT
    *,
    EXISTS (
        FROM known AS k
        WHERE k.source_name = o.source_name AND k.key_value = regexp_replace(o.key_value, '[\s\v]', '', 'g')
    ) AS fixable_by_cleaning
FROM orphans AS o
