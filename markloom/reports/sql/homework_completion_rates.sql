-- uses: clean_roster, sheet_cells
WITH expected AS (
    SELECT DISTINCT coalesce(section_id, 0) AS section_id, sid, unnest(range(1, 11))::INT AS homework_no
    FROM clean_roster
    WHERE sid IS NOT NULL
), completed AS (
    SELECT DISTINCT lower(sid) AS sid, assessment FROM sheet_cells WHERE points IS NOT NULL OR submitted_at IS NOT NULL
)
SELECT
    section_id, homework_no, count(*) AS n_students, count(c.sid) AS n_completed,
    n_completed / n_students AS completion_rate
FROM expected AS e
LEFT JOIN completed AS c ON c.sid = e.sid AND c.assessment = 'homework_' || homework_no
GROUP BY section_id, homework_no
