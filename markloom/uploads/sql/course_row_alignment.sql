-- uses: good_records
WITH placed AS (
    SELECT *, (row_number() OVER (PARTITION BY course_folder, file_name ORDER BY line_no))::INT AS row_no
    FROM good_records
), in_roster AS (
    SELECT
        course_folder, row_no,
        nullif(lower(regexp_replace(fields[list_position(names, 'NETID')], '[\s\v]', '', 'g')), '') AS roster_netid
    FROM placed
    WHERE file_name = 'roster.csv'
), in_sheet AS (
    SELECT course_folder, row_no, lower(fields[list_position(names, 'SID')]) AS sheet_sid
    FROM placed
    WHERE file_name = 'hw_exam_grades.csv'
)
SELECT *, coalesce(roster_netid = sheet_sid, false) AS same_student
FROM in_roster
FULL JOIN in_sheet USING (course_folder, row_no)
