-- uses: good_records
WITH per_header AS (
    SELECT *, unnest(list_distinct(names)) AS name FROM good_records WHERE file_name = 'hw_exam_grades.csv'
), cells AS (
    SELECT
        *,
        fields[list_position(names, name)] AS points_text,
        fields[list_position(names, name || '_-_MAX_POINTS')] AS max_text,
        fields[list_position(names, name || '_-_SUBMISSION_TIME')] AS time_text,
        try_cast(replace(time_text[20:], ':', '') AS INT) AS zone
    FROM per_header
    WHERE regexp_full_match(name, '(HOMEWORK|EXAM)_[1-9]\d{0,2}')
)
SELECT
    course_folder, line_no,
    lower(split_part(name, '_', 1)) AS category,
    split_part(name, '_', 2)::INT AS assessment_no,
    fields[list_position(names, 'SID')] AS sid,
    fields[list_position(names, 'FIRST_NAME')] AS first_name,
    fields[list_position(names, 'LAST_NAME')] AS last_name,
    try_cast(regexp_extract(points_text, '^-?\d{1,9}(\.\d{1,6})?$') AS DOUBLE) AS points,
    try_cast(regexp_extract(max_text, '^-?\d{1,9}(\.\d{1,6})?$') AS DOUBLE) AS max_points,
    CASE WHEN regexp_full_match(
        time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d ?[+-]((0\d|1[0-7]):?[0-5]\d|18:?00)'
    ) THEN timezone('UTC', try_cast(time_text[:19] AS TIMESTAMP) - to_minutes(zone // 100 * 60 + zone % 100))
    END AS submitted_at
FROM cells
