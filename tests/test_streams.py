"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from markloom.plain_sql import load_statement
from markloom.sources import buckets
from markloom.sources.filesystem import InputError
from markloom.sources.keyed_table import KeyedTable
from markloom.sources.tables import stream_table
from markloom.streaming import queries
from markloom.streaming.uploads import LiveCourseGrades, LiveFolderReadiness
from markloom.workspace import literal_table
from tests import made_up
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.faults import SimulatedCrash, crash_before_commit
from tests.made_up import quiz_row, roster_row, sheet_row, upload_row


class FileStreamSource:
    """A directory of Parquet tables, one of which is a streaming source that receives new files."""

    def __init__(self, folder, tables, streaming_table):
        self.tables = str(folder)
        self._growing = streaming_table
        self._inbox = folder / f"{streaming_table}.parquet"
        self._inbox.mkdir(parents=True)
        for name in tables.keys() - {streaming_table}:
            pq.write_table(
                made_up.arrow_table(name, tables[name]), folder / f"{name}.parquet"
            )

    def deliver(self, rows):
        """Add a file atomically so that a running stream never reads a partial write."""
        temp_path = self._inbox.with_name(
            f"delivery-{len(list(self._inbox.iterdir()))}.parquet"
        )
        pq.write_table(made_up.arrow_table(self._growing, rows), temp_path)
        temp_path.rename(self._inbox / temp_path.name)


@pytest.mark.parametrize(
    ("stream", "source", "expected"),
    [
        (queries.stream_final_grades, "quiz_grades", "current_final_grades"),
        (queries.stream_section_quiz_means, "quiz_grades", "section_quiz_means"),
        (queries.stream_latest_corrections, "sheet_corrections", "latest_corrections"),
        (
            queries.stream_daily_correction_counts,
            "sheet_corrections",
            "daily_correction_counts",
        ),
        (queries.stream_course_folder_readiness, "course_files", "folder_readiness"),
        (queries.stream_course_grades, "course_files", "current_course_grades"),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, stream, source, expected
):
    tables = made_up.awkward_tables()
    rows = random.Random(3).sample(tables[source], len(tables[source]))
    file_source = FileStreamSource(tmp_path / "in", tables, source)
    output = str(tmp_path / "out")

    file_source.deliver(rows[0::3])
    assert_matches_sql(
        stream(spark, file_source.tables, output),
        file_source.tables,
        load_statement(expected),
    )
    file_source.deliver(rows[1::3])
    with crash_before_commit("/table/"), pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        stream(spark, file_source.tables, output)
    file_source.deliver(rows[2::3])
    assert_matches_sql(
        stream(spark, file_source.tables, output),
        file_source.tables,
        load_statement(expected),
    )


@pytest.mark.parametrize(
    ("stream", "source", "expected"),
    [
        (queries.stream_section_quiz_means, "quiz_grades", "section_quiz_means"),
        (
            queries.stream_daily_correction_counts,
            "sheet_corrections",
            "daily_correction_counts",
        ),
    ],
)
def test_batch_replay_after_merge_is_idempotent(
    spark, tmp_path, stream, source, expected
):
    tables = made_up.awkward_tables()
    file_source = FileStreamSource(tmp_path / "in", tables, source)
    output = tmp_path / "out"
    file_source.deliver(tables[source][0::2])
    stream(spark, file_source.tables, str(output))
    # Clear the checkpoint's commit log so that Spark replays the batch.
    for commit_file in (output / "progress" / "commits").iterdir():
        commit_file.unlink()
    file_source.deliver(tables[source][1::2])
    assert_matches_sql(
        stream(spark, file_source.tables, str(output)),
        file_source.tables,
        load_statement(expected),
    )


def test_stream_rejects_existing_table_without_checkpoint(
    spark, empty_tables, tmp_path
):
    stream = LiveFolderReadiness(
        stream_table(spark, empty_tables, "course_files"), str(tmp_path)
    )
    stream.table.merge(stream.read())
    with pytest.raises(InputError, match="progress is missing"):
        stream.catch_up()


def test_running_stream_processes_new_files(spark, tmp_path):
    file_source = FileStreamSource(tmp_path / "in", {}, "course_files")
    stream = LiveFolderReadiness(
        stream_table(spark, file_source.tables, "course_files"), str(tmp_path / "out")
    )
    query = stream.start(every="100 milliseconds")
    try:
        for n_missing, file_name in [(6, "roster.csv"), (5, "quiz_1_grades.csv")]:
            file_source.deliver([upload_row("algebra", file_name, "")])
            query.processAllAvailable()
            assert len(stream.read().first().missing_files) == n_missing
    finally:
        query.stop()


def test_last_course_file_triggers_grading_and_clears_buffered_text(spark, tmp_path):
    quiz_csv = "Email,First Name,Last Name,Grade\na@x,Ann,Doe,5"
    file_source = FileStreamSource(tmp_path / "in", {}, "course_files")
    stream = LiveCourseGrades(
        stream_table(spark, file_source.tables, "course_files"), str(tmp_path / "out")
    )

    file_source.deliver(
        [
            upload_row("algebra", f"quiz_{number}_grades.csv", quiz_csv)
            for number in range(1, 6)
        ]
    )
    file_source.deliver(
        [upload_row("algebra", "roster.csv", "NetID,Email Address,Section\nA1,A@X,2")]
    )
    assert stream.catch_up().isEmpty()
    assert stream.waiting_files.read().dropna().count() == 6

    file_source.deliver(
        [
            upload_row(
                "algebra",
                "hw_exam_grades.csv",
                "SID,First Name,Last Name,Exam 1\na1,Ann,Doe,9",
            )
        ]
    )
    assert stream.catch_up().collect() == [("algebra", "a1", 2, None, None, None)]
    assert stream.waiting_files.read().dropna().isEmpty()


def test_student_grade_is_upserted_then_deleted_once_ambiguous(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 1)
    tables = {
        "roster": [roster_row("a", "a@x"), roster_row("a", "other@x")],
        "hw_exam_grades": [sheet_row("a")],
    }
    file_source = FileStreamSource(tmp_path / "in", tables, "quiz_grades")

    def ingest_and_get_grades(*rows):
        file_source.deliver(list(rows))
        grades_df = queries.stream_final_grades(
            spark, file_source.tables, str(tmp_path / "out")
        )
        return [row.final_grade for row in grades_df.collect()]

    assert ingest_and_get_grades(quiz_row("a@x", 1, 11)) == ["C"]
    assert ingest_and_get_grades(quiz_row("a@x", 1, 0), quiz_row("a@x", 2, 15)) == ["B"]
    assert ingest_and_get_grades(quiz_row("other@x", 1, 5)) == []
    assert ingest_and_get_grades(quiz_row("other@x", 2, 5)) == []


def test_keyed_table_keeps_latest_row_across_snapshots_and_crashes(spark, tmp_path):
    schema, expected = "key int, value int", {}
    table = KeyedTable(spark, str(tmp_path), ["key"], schema, snapshot_every=3)
    assert table.read().collect() == []
    for version in range(5):
        with crash_before_commit(), pytest.raises(SimulatedCrash):
            table.merge(literal_table(spark, [(-1, -1)], schema))
        changes = {version: version, version + 1: None, 0: version}
        table.merge(literal_table(spark, changes.items(), schema))
        table.merge(literal_table(spark, [(-2, -2)], schema), version)
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert dict(table.read(as_of=1).collect()) == {0: 1, 1: 1, 2: None}


def test_keyed_table_deletes_only_its_own_superseded_versions(spark, tmp_path):
    schema = "key int, value int"
    KeyedTable(spark, str(tmp_path), ["key"], schema).merge(
        literal_table(spark, [(0, 0)], schema)
    )
    table = KeyedTable(spark, str(tmp_path), ["key"], schema, snapshot_every=2)
    for version in range(1, 7):
        table.merge(literal_table(spark, [(0, version)], schema))
    assert sorted(int(folder.name[:12]) for folder in tmp_path.iterdir()) == [
        0,
        4,
        5,
        6,
    ]
    assert table.read(as_of=4).collect() == [(0, 4)]
    with pytest.raises(ValueError, match="no longer kept"):
        table.read(as_of=3)


def test_key_lookup_prunes_bucket_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 20)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.merge(spark.range(100).selectExpr("id AS key", "0 AS value"))
    table.merge(spark.range(7, 9).selectExpr("id AS key", "1 AS value"))
    matched_df = table.read(
        keys=literal_table(spark, [(6,), (7,), (7,), (500,)], "key int")
    )
    assert (
        sorted(matched_df.collect()) == [(6, 0), (7, 1)] and table.read().count() == 100
    )
    assert re.search(
        r"PartitionFilters: \[.*bucket_of_5", get_physical_plan(matched_df, "formatted")
    )
