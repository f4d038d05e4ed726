-- uses: quiz_attempts
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY email, first_name, last_name, quiz_no ORDER BY delivered_at, grade NULLS FIRST
        ) AS attempt_no
    FROM quiz_attempts
)
SELECT
    email, first_name, last_name, quiz_no, attempt_no, delivered_at, grade,
    max(grade) OVER (sitting ORDER BY attempt_no) AS best_so_far,
    grade IS NOT NULL AND row_number() OVER (sitting ORDER BY grade DESC NULLS LAST, attempt_no) = 1 AS counted
FROM numbered
WINDOW sitting AS (PARTITION BY email, first_name, last_name, quiz_no)
