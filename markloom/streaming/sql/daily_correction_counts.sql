SELECT
    timezone('UTC', changed_at)::DATE AS change_day,
    target_column,
    count(*) AS n_corrections,
    count(*) FILTER (new_points IS NULL AND new_text IS NULL) AS n_cleared,
    count(*) FILTER (logged_at > changed_at + INTERVAL 24 HOURS) AS n_late
FROM (SELECT DISTINCT * FROM sheet_corrections)
GROUP BY ALL
