-- uses: sheet_cells, due_times
WITH earliest AS (
    SELECT lower(sid), assessment, min(submitted_at) AS submitted_at FROM sheet_cells WHERE sid <> '' GROUP BY ALL
), delays AS (
    SELECT assessment, (epoch_us(submitted_at) - epoch_us(due_at)) / 3600e6 AS delay
    FROM due_times LEFT JOIN earliest USING (assessment)
)
SELECT
    assessment,
    count(delay) AS n_submitted,
    count(*) FILTER (delay > 0) AS n_late,
    n_late / nullif(n_submitted, 0) AS late_rate,
    median(delay) FILTER (delay > 0) AS median_hours_late,
    max(delay) FILTER (delay > 0) AS max_hours_late
FROM delays
GROUP BY assessment
