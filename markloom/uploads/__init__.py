"""Process courses in bulk from their uploaded files: ``course_folder, file_name, modified_at, csv_text``."""
