-- uses: course_grades
SELECT course_folder, sid, section_number, final_score, ceiling_score, final_grade FROM course_grades
