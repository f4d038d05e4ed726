SELECT 'homework_' || n AS assessment, TIMESTAMPTZ '2019-08-29 15:56:02+00' + to_hours(168 * (n - 1)) AS due_at
FROM range(1, 11) AS numbers(n)
UNION ALL
SELECT 'exam_' || n, ('2019-' || (9 + n) || '-08 19:30:07+00')::TIMESTAMPTZ
FROM range(1, 4) AS numbers(n)
