-- uses: roster_sheet_join, quiz_takers
SELECT sid, first_name, last_name, email, coalesce(COLUMNS('^(section_id|(homework|exam|quiz)_.*)$'), 0) AS '\1'
FROM roster_sheet_join
JOIN quiz_takers USING (email, first_name, last_name)
