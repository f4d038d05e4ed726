-- uses: graded_students
SELECT
    sid AS netid,
    CASE
        WHEN sid NOT IN (SELECT sid FROM roster_sheet_join) THEN 'no_sheet_row'
        WHEN count(*) FILTER (email IN (SELECT lower(email) FROM quiz_rows)) = 0 THEN 'no_quiz_email'
        WHEN sid NOT IN (SELECT sid FROM matched_pairs) THEN 'name_mismatch'
        WHEN sid NOT IN (SELECT sid FROM combined_student_sheet) THEN 'ambiguous'
        ELSE 'no_exam_maximum'
    END AS reason,
    count(*) AS n_roster_rows
FROM clean_roster
WHERE sid IS NOT NULL AND sid NOT IN (SELECT sid FROM graded_students)
GROUP BY sid
