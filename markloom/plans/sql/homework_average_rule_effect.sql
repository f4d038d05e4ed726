-- uses: result_sheet
SELECT
    sid,
    homework_score,
    (if(homework_1_max_points = 0, 0, homework_1 / homework_1_max_points)
        + if(homework_2_max_points = 0, 0, homework_2 / homework_2_max_points)
        + if(homework_3_max_points = 0, 0, homework_3 / homework_3_max_points)
        + if(homework_4_max_points = 0, 0, homework_4 / homework_4_max_points)
        + if(homework_5_max_points = 0, 0, homework_5 / homework_5_max_points)
        + if(homework_6_max_points = 0, 0, homework_6 / homework_6_max_points)
        + if(homework_7_max_points = 0, 0, homework_7 / homework_7_max_points)
        + if(homework_8_max_points = 0, 0, homework_8 / homework_8_max_points)
        + if(homework_9_max_points = 0, 0, homework_9 / homework_9_max_points)
        + if(homework_10_max_points = 0, 0, homework_10 / homework_10_max_points)) / 10 AS mean_of_ratios,
    greatest(mean_of_ratios, total_homework) AS alt_homework_score,
    final_grade,
    exam_1_score * 0.05e0 + exam_2_score * 0.1e0 + exam_3_score * 0.15e0
        + quiz_score * 0.3e0 + alt_homework_score * 0.4e0 AS alt_final_score,
    CASE WHEN ceil(alt_final_score * 100) >= 90 THEN 'A' WHEN ceil(alt_final_score * 100) >= 80 THEN 'B'
        WHEN ceil(alt_final_score * 100) >= 70 THEN 'C' WHEN ceil(alt_final_score * 100) >= 60 THEN 'D'
        WHEN ceil(alt_final_score * 100) < 60 THEN 'F' END AS alt_final_grade,
    alt_final_grade IS DISTINCT FROM final_grade AS grade_changed
FROM result_sheet
