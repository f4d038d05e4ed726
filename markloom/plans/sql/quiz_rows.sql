-- The rows of the five quiz files.
SELECT *, file_name[6]::INT AS quiz_no
FROM quiz_grades
WHERE regexp_full_match(file_name, 'quiz_[1-5]_grades\.csv')
