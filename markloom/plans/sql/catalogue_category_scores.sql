-- uses: student_marks
WITH shares AS (
    SELECT
        s.sid, category,
        count(*) AS n_assessments,
        sum(coalesce(points, 0)) / sum(max_points) AS total_share,
        avg(coalesce(points, 0) / max_points) AS mean
    FROM combined_student_sheet AS s
    JOIN assessments AS a ON a.max_points > 0
    LEFT JOIN student_marks AS m ON m.sid = s.sid AND m.assessment = a.assessment
    GROUP BY ALL
)
SELECT
    * EXCLUDE (mean),
    if(abs(mean) < 1e-12, 0, mean) AS mean_share,
    greatest(total_share, mean_share) AS category_score
FROM shares
