SELECT
    sid,
    coalesce(list_sum([*COLUMNS('^homework_\d+$')]), 0)::BIGINT AS sum_points,
    coalesce(list_sum([*COLUMNS('^homework_\d+_max_points$')]), 0)::BIGINT AS sum_max_points,
    if(sum_max_points = 0, 0, sum_points / sum_max_points) AS total_homework,
    total_homework / 10 AS average_homework,
    greatest(total_homework, average_homework) AS homework_score
FROM hw_exam_grades
