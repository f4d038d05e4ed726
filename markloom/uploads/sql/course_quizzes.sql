-- uses: good_records
SELECT
    course_folder,
    try_cast(split_part(file_name, '_', 2) AS INT) AS quiz_no,
    line_no,
    lower(fields[list_position(names, 'EMAIL')]) AS email,
    fields[list_position(names, 'FIRST_NAME')] AS first_name,
    fields[list_position(names, 'LAST_NAME')] AS last_name,
    try_cast(regexp_extract(fields[list_position(names, 'GRADE')], '^-?\d{1,9}(\.\d{1,6})?$') AS DOUBLE) AS grade,
    if(grade IS NULL, fields[list_position(names, 'GRADE')], NULL) AS unreadable_grade
FROM good_records
WHERE regexp_full_match(file_name, 'quiz_[1-9]\d{0,2}_grades\.csv')
