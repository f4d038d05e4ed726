"""Streaming tables built from course file uploads."""

from pyspark.sql import DataFrame

from markloom.course import STANDARD_COURSE, Course
from markloom.sources.keyed_table import KeyedTable
from markloom.sources.layout import required_files
from markloom.sources.tables import SCHEMAS
from markloom.streaming.live_table import LiveTable
from markloom.uploads.grading import find_complete_folders, grade_courses
from markloom.uploads.inspection import folder_readiness
from markloom.uploads.records import FILE_KEY_COLUMNS, filter_files_by_name


class LiveFolderReadiness(LiveTable):
    """The readiness of each course folder: which required files are missing, or when it became complete."""

    keys = ["course_folder"]
    schema = "course_folder string, first_upload_at timestamp, missing_files array<string>, ready_at timestamp"

    def __init__(
        self, files: DataFrame, folder: str, course: Course = STANDARD_COURSE
    ) -> None:
        super().__init__(files, folder)
        self._course = course

    def updates(self) -> DataFrame:
        return folder_readiness(self.source, self._course)


class LiveCourseGrades(LiveTable):
    """Grades for each course, written in the micro-batch that contains its last required file.

    Until then, a folder's files are buffered in a separate table, because they are too large for the state store.
    Their contents are cleared from that table once the course is graded.
    """

    keys = ["course_folder", "sid"]
    schema = (
        "course_folder string, sid string, section_number int, final_score double, ceiling_score bigint, "
        "final_grade string"
    )

    def __init__(
        self, files: DataFrame, folder: str, course: Course = STANDARD_COURSE
    ) -> None:
        super().__init__(files, folder)
        self._course = course
        self.waiting_files = KeyedTable(
            files.sparkSession,
            f"{folder}/waiting_files",
            list(FILE_KEY_COLUMNS),
            SCHEMAS["course_files"],
        )

    def updates(self) -> DataFrame:
        return filter_files_by_name(self.source, *required_files(self._course))

    def rows_to_merge(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        # Read the previous version so that a replayed batch sees the same buffered files as its first attempt.
        buffered_files = self.waiting_files.read(as_of=batch_id - 1).dropna(
            subset="csv_text"
        )
        previous_files = buffered_files.join(
            batch_df, "course_folder", "left_semi"
        ).join(batch_df, list(FILE_KEY_COLUMNS), "left_anti")
        files = self.stage(previous_files.unionByName(batch_df), "files")

        complete_folders = find_complete_folders(files, self._course)
        files_to_buffer = batch_df.join(complete_folders, "course_folder", "left_anti")
        tombstones = files.join(complete_folders, "course_folder", "left_semi").drop(
            "csv_text"
        )
        self.waiting_files.merge(
            files_to_buffer.unionByName(tombstones, allowMissingColumns=True), batch_id
        )
        return grade_courses(files, self._course).select(self.columns)
