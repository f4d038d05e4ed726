-- uses: latest_corrections
WITH changes AS (
    SELECT sid, map(list(target_column), list({points: new_points, text: new_text})) AS cells
    FROM latest_corrections
    WHERE regexp_full_match(target_column, 'first_name|last_name|homework_([1-9]|10)|exam_[1-3]')
    GROUP BY sid
)
SELECT
    s.sid,
    if(cells['first_name'] IS NULL, first_name, cells['first_name'].text) AS first_name,
    if(cells['last_name'] IS NULL, last_name, cells['last_name'].text) AS last_name,
    if(cells['homework_1'] IS NULL, homework_1, cells['homework_1'].points) AS homework_1,
    if(cells['homework_2'] IS NULL, homework_2, cells['homework_2'].points) AS homework_2,
    if(cells['homework_3'] IS NULL, homework_3, cells['homework_3'].points) AS homework_3,
    if(cells['homework_4'] IS NULL, homework_4, cells['homework_4'].points) AS homework_4,
    if(cells['homework_5'] IS NULL, homework_5, cells['homework_5'].points) AS homework_5,
    if(cells['homework_6'] IS NULL, homework_6, cells['homework_6'].points) AS homework_6,
    if(cells['homework_7'] IS NULL, homework_7, cells['homework_7'].points) AS homework_7,
    if(cells['homework_8'] IS NULL, homework_8, cells['homework_8'].points) AS homework_8,
    if(cells['homework_9'] IS NULL, homework_9, cells['homework_9'].points) AS homework_9,
    if(cells['homework_10'] IS NULL, homework_10, cells['homework_10'].points) AS homework_10,
    if(cells['exam_1'] IS NULL, exam_1, cells['exam_1'].points) AS exam_1,
    if(cells['exam_2'] IS NULL, exam_2, cells['exam_2'].points) AS exam_2,
    if(cells['exam_3'] IS NULL, exam_3, cells['exam_3'].points) AS exam_3,
    coalesce(cardinality(cells), 0)::INT AS n_corrected_cells
FROM hw_exam_grades AS s
LEFT JOIN changes AS c ON c.sid = lower(s.sid)
