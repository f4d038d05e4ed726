-- uses: quiz_rows
SELECT lower(email) AS email, first_name, last_name, quiz_no, grade, delivered_at
FROM quiz_rows
WHERE email <> '' AND first_name <> '' AND last_name <> ''
