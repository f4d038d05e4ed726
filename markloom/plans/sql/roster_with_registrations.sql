WITH appended AS (
    SELECT 'roster' AS origin, student_number, netid, email_address AS email, section_id FROM roster
    UNION ALL
    SELECT 'registration', student_number, netid, email, section_id FROM registrations
), cleaned AS (
    SELECT * REPLACE (
        nullif(upper(replace(regexp_replace(netid, '[\s\v]', '', 'g'), 'ß', 'SS')), '') AS netid,
        nullif(upper(replace(regexp_replace(email, '[\s\v]', '', 'g'), 'ß', 'SS')), '') AS email
    )
    FROM appended
)
SELECT
    *,
    origin = 'registration'
        AND EXISTS (FROM cleaned AS r WHERE r.origin = 'roster' AND r.netid = c.netid) AS already_enrolled
FROM cleaned AS c
