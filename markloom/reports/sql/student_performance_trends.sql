-- uses: combined_student_sheet
WITH cells AS (
    SELECT
        sid,
        unnest(range(1, 11)) AS n,
        unnest([*COLUMNS('^homework_\d+$')]) AS points,
        unnest([*COLUMNS('^homework_\d+_max_points$')]) AS max_points
    FROM combined_student_sheet
), fits AS (
    SELECT
        sid,
        count(ratio)::INT AS n_homeworks,
        avg(ratio) FILTER (n <= 5) AS early,
        avg(ratio) FILTER (n > 5) AS late,
        if(n_homeworks > 1, regr_slope(ratio, n), NULL) AS change
    FROM (SELECT sid, n, if(max_points > 0, points / max_points, NULL) AS ratio FROM cells)
    GROUP BY sid
)
SELECT
    sid, n_homeworks,
    if(abs(early) < 1e-12, 0, early) AS early_mean,
    if(abs(late) < 1e-12, 0, late) AS late_mean,
    if(abs(change) < 1e-12, 0, change) AS slope,
    CASE sign(slope) WHEN 1 THEN 'rising' WHEN -1 THEN 'falling' WHEN 0 THEN 'flat' END AS trend
FROM fits
