-- uses: course_rosters, course_sheets, course_quizzes, course_folder_inventory
WITH sheet AS (
    SELECT
        course_folder, line_no, lower(sid) AS sid, first_name, last_name,
        max(coalesce(points, 0) / nullif(max_points, 0)) FILTER (category = 'exam' AND assessment_no = 1)
            AS exam_1_score,
        max(coalesce(points, 0) / nullif(max_points, 0)) FILTER (category = 'exam' AND assessment_no = 2)
            AS exam_2_score,
        max(coalesce(points, 0) / nullif(max_points, 0)) FILTER (category = 'exam' AND assessment_no = 3)
            AS exam_3_score,
        coalesce(
            sum(points ORDER BY assessment_no) FILTER (category = 'homework')
                / nullif(sum(max_points ORDER BY assessment_no) FILTER (category = 'homework'), 0),
            0
        ) AS total,
        greatest(total, total / nullif(count(*) FILTER (category = 'homework'), 0)) AS homework_score
    FROM course_sheets
    GROUP BY course_folder, line_no, sid, first_name, last_name
), takers AS (
    SELECT
        course_folder, email, first_name, last_name,
        coalesce(max(grade) FILTER (quiz_no = 1), 0) AS quiz_1_grades,
        coalesce(max(grade) FILTER (quiz_no = 2), 0) AS quiz_2_grades,
        coalesce(max(grade) FILTER (quiz_no = 3), 0) AS quiz_3_grades,
        coalesce(max(grade) FILTER (quiz_no = 4), 0) AS quiz_4_grades,
        coalesce(max(grade) FILTER (quiz_no = 5), 0) AS quiz_5_grades
    FROM course_quizzes
    WHERE quiz_no <= 5
    GROUP BY ALL
), enrolled AS (
    SELECT course_folder, lower(netid) AS sid, lower(email) AS email, coalesce(section_number, 0) AS section_number
    FROM course_rosters
    WHERE course_folder IN (SELECT course_folder FROM course_folder_inventory WHERE is_complete)
), scored AS (
    SELECT
        *,
        (quiz_1_grades::DOUBLE + quiz_2_grades + quiz_3_grades + quiz_4_grades + quiz_5_grades) / 69 AS total_quizzes,
        (quiz_1_grades / 11 + quiz_2_grades / 15 + quiz_3_grades / 17 + quiz_4_grades / 14
            + quiz_5_grades / 12) / 5 AS average_quiz_scores,
        greatest(total_quizzes, average_quiz_scores) AS quiz_score,
        exam_1_score * 0.05e0 + exam_2_score * 0.1e0 + exam_3_score * 0.15e0
            + quiz_score * 0.3e0 + homework_score * 0.4e0 AS final_score,
        ceil(final_score * 100)::BIGINT AS ceiling_score,
        CASE WHEN ceiling_score >= 90 THEN 'A' WHEN ceiling_score >= 80 THEN 'B'
            WHEN ceiling_score >= 70 THEN 'C' WHEN ceiling_score >= 60 THEN 'D'
            WHEN ceiling_score < 60 THEN 'F' END AS final_grade
    FROM enrolled
    JOIN sheet USING (course_folder, sid)
    JOIN takers USING (course_folder, email, first_name, last_name)
), variants AS (
    SELECT DISTINCT
        course_folder, sid, section_number, exam_1_score, exam_2_score, exam_3_score, homework_score, quiz_score,
        final_score, ceiling_score, final_grade
    FROM scored
)
SELECT * FROM variants QUALIFY count(*) OVER (PARTITION BY course_folder, sid) = 1
