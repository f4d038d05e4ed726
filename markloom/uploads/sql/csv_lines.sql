-- Every non-empty line of every uploaded CSV file. The fields of a badly quoted line are null.
WITH split AS (
    SELECT course_folder, file_name, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM course_files
    WHERE file_name LIKE '%.csv'
), numbered AS (
    SELECT course_folder, file_name, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM split
)
SELECT
    *,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM numbered
WHERE line <> ''
