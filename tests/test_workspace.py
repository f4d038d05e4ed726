"""Workspace cleanup deletes only the data that the library staged."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from markloom.sources.filesystem import ManagedFolder
from markloom.workspace import (
    run_concurrently,
    stage_result,
    stage_table,
    temporary_tables,
)


def _table_exists(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).exists()


def test_temporary_tables_are_deleted_on_context_exit_even_if_staged_by_other_threads(
    spark,
):
    with temporary_tables():
        outer_df = stage_table(spark.range(3), "outer")
        with temporary_tables():
            (inner_df,) = run_concurrently(
                spark, [lambda: stage_table(outer_df, "inner")]
            )
        assert _table_exists(outer_df) and not _table_exists(inner_df)
    assert not _table_exists(outer_df)


def test_staged_result_outlives_intermediate_tables(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(stage_table(spark.range(3), "step"))
        return intermediate_dfs[0].groupBy().sum()

    assert stage_result(spark, compute, "result").collect() == [(3,)]
    assert not _table_exists(intermediate_dfs[0])


def test_stage_result_preserves_parallelism_and_limits_output_files(spark):
    cores = spark.sparkContext.defaultParallelism
    task_id_udf = udf(lambda: TaskContext.get().taskAttemptId(), "bigint")
    task_ids_df = spark.range(3 * cores, numPartitions=3 * cores).select(
        task_id_udf().alias("task")
    )
    staged_df = stage_result(spark, lambda: task_ids_df, "tasks")
    assert (
        staged_df.distinct().count() == 3 * cores
        and len(staged_df.inputFiles()) <= cores
    )


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(OSError, match="new folder"):
        ManagedFolder(spark, str(tmp_path))
