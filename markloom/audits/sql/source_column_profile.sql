WITH figures AS (
    SELECT 'roster' AS source_table, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM roster)
    UNPIVOT (counts FOR source_column IN (COLUMNS(*)))
    UNION ALL
    SELECT 'hw_exam_grades' AS source_table, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM hw_exam_grades)
    UNPIVOT (counts FOR source_column IN (COLUMNS(*)))
    UNION ALL
    SELECT 'quiz_grades' AS source_table, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM quiz_grades)
    UNPIVOT (counts FOR source_column IN (COLUMNS(*)))
)
SELECT source_table, source_column, counts[1] AS n_rows, counts[1] - counts[2] AS n_nulls, counts[3] AS n_distinct
FROM figures
