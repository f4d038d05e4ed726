-- uses: quiz_rows
WITH keyed (key_name, key, whole_row) AS (
    SELECT 'roster_netid', lower(upper(replace(regexp_replace(netid, '[\s\v]', '', 'g'), 'ß', 'SS'))), to_json(r)
    FROM roster AS r
    UNION ALL
    SELECT 'roster_email', lower(upper(replace(regexp_replace(email_address, '[\s\v]', '', 'g'), 'ß', 'SS'))), to_json(r)
    FROM roster AS r
    UNION ALL
    SELECT 'sheet_sid', lower(sid), to_json(s) FROM hw_exam_grades AS s
    UNION ALL
    SELECT 'quiz_' || quiz_no || '_email', lower(email), to_json(q) FROM quiz_rows AS q
)
SELECT key_name, coalesce(key, '') AS key_value, count(*) AS n_rows, count(DISTINCT whole_row) AS n_variants
FROM keyed
GROUP BY 1, 2
HAVING n_rows > 1 OR key_value = ''
