-- uses: csv_headers
WITH header_fields AS (
    SELECT course_folder, names, generate_subscripts(names, 1)::INT AS field_no, unnest(names) AS normal_name
    FROM csv_headers
    WHERE file_name = 'hw_exam_grades.csv'
)
SELECT
    course_folder, field_no, normal_name,
    CASE
        WHEN contains(normal_name, 'SUBMISSION') THEN 'dropped'
        WHEN normal_name IN ('FIRST_NAME', 'LAST_NAME', 'SID') THEN 'identity'
        WHEN regexp_full_match(normal_name, '(HOMEWORK|EXAM)_[1-9]\d{0,2}') THEN 'points'
        WHEN regexp_full_match(normal_name, '(HOMEWORK|EXAM)_[1-9]\d{0,2}_-_MAX_POINTS') THEN 'max_points'
        ELSE 'other'
    END AS column_role,
    CASE WHEN column_role LIKE '%points' THEN lower(split_part(normal_name, '_', 1)) END AS category,
    CASE WHEN column_role LIKE '%points' THEN split_part(normal_name, '_', 2)::INT END AS assessment_no,
    len(list_filter(names, lambda other: other = normal_name)) > 1 AS collides,
    CASE column_role
        WHEN 'points' THEN NOT list_contains(names, normal_name || '_-_MAX_POINTS')
        WHEN 'max_points' THEN NOT list_contains(names, replace(normal_name, '_-_MAX_POINTS', ''))
        ELSE false
    END AS unpaired
FROM header_fields
