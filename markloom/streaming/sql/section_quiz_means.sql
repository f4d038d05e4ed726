-- uses: clean_roster, quiz_rows
SELECT
    section_id, quiz_no,
    count(*) AS n_grades,
    avg(grade) AS mean_grade,
    min(grade) AS min_grade,
    max(grade) AS max_grade,
    max(delivered_at) AS last_delivered_at
FROM quiz_rows AS q
JOIN (SELECT DISTINCT email, coalesce(section_id, 0) AS section_id FROM clean_roster) AS r ON r.email = lower(q.email)
WHERE grade IS NOT NULL
GROUP BY ALL
