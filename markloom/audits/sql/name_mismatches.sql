-- uses: roster_sheet_join, quiz_attempts
WITH differing AS (
    SELECT
        sid, email,
        s.first_name AS sheet_first_name, s.last_name AS sheet_last_name,
        q.first_name AS quiz_first_name, q.last_name AS quiz_last_name,
        count(DISTINCT quiz_no)::INT AS n_quizzes,
        regexp_replace(lower(s.first_name), '[\s\v]', '', 'g')
            <> regexp_replace(lower(q.first_name), '[\s\v]', '', 'g') AS first_differs,
        regexp_replace(lower(s.last_name), '[\s\v]', '', 'g')
            <> regexp_replace(lower(q.last_name), '[\s\v]', '', 'g') AS last_differs
    FROM roster_sheet_join AS s
    JOIN quiz_attempts AS q USING (email)
    WHERE s.first_name <> '' AND s.last_name <> '' AND (s.first_name <> q.first_name OR s.last_name <> q.last_name)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (first_differs, last_differs),
    CASE WHEN first_differs AND last_differs THEN 'both_names' WHEN first_differs THEN 'first_name'
        WHEN last_differs THEN 'last_name' ELSE 'case_or_blanks' END AS mismatch_kind
FROM differing
