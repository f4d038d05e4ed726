-- uses: clean_roster
SELECT r.sid, r.email, r.section_id, first_name, last_name, COLUMNS('^(homework|exam)_\d+(_max_points)?$')
FROM clean_roster AS r
JOIN hw_exam_grades AS s ON lower(s.sid) = r.sid
