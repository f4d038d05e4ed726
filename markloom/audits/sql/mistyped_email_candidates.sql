-- uses: clean_roster
-- DuckDB's edit distance counts bytes, so it only narrows the pairs; the edit itself is checked by code point.
WITH orphans AS (
    SELECT nullif(lower(upper(replace(regexp_replace(email, '[\s\v]', '', 'g'), 'ß', 'SS'))), '') AS typed, count(*) AS n
    FROM quiz_grades
    WHERE typed NOT IN (SELECT email FROM clean_roster WHERE email IS NOT NULL)
    GROUP BY ALL
), near AS MATERIALIZED (
    SELECT typed, email, n
    FROM orphans
    JOIN (SELECT DISTINCT email FROM clean_roster)
        ON abs(length(typed) - length(email)) <= 1 AND levenshtein(typed, email) <= 8
)
SELECT typed AS quiz_email, email AS roster_email, n AS n_quiz_rows, count(*) OVER (PARTITION BY typed) AS n_candidates
FROM near
WHERE list_bool_or([
    left(typed, i - 1) = left(email, i - 1) AND (
        substr(typed, i + 1) = substr(email, i + 1)
        OR substr(typed, i + 1) = substr(email, i)
        OR substr(typed, i) = substr(email, i + 1)
        OR substr(typed, i + 1, 1) || substr(typed, i, 1) || substr(typed, i + 2) = substr(email, i)
    ) FOR i IN range(1, length(typed) + 2)
])
