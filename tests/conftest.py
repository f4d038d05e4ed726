"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from markloom import Cohort, build_session, grade, read_cohort
from markloom.workspace import SHARED_FOLDER_SETTING, stage_table
from tests import made_up

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    # Make joins without join keys fail instead of producing a Cartesian product.
    "spark.sql.crossJoin.enabled": "false",
    # Results must not depend on the session time zone, so the tests run in an unusual one.
    "spark.sql.session.timeZone": "Pacific/Chatham",
    # The tests run many short jobs, which finish faster without the JVM's optimising compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session("markloom-tests", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark SQL settings for one test."""
    original_values = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings: Callable[[dict[str, str]], None]) -> None:
    """Disable automatic broadcast joins and partition coalescing so that small tables are planned like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to a dataset of about 3,000 students with a realistic rate of data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.awkward_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_results(spark: SparkSession, sample_tables: str) -> DataFrame:
    return stage_table(grade(read_cohort(spark, sample_tables)), "results")


@pytest.fixture(scope="session")
def awkward_results(spark: SparkSession, awkward_tables: str) -> DataFrame:
    return stage_table(grade(read_cohort(spark, awkward_tables)), "results")


@pytest.fixture(params=["sample_results", "awkward_results"])
def results(request: pytest.FixtureRequest) -> DataFrame:
    """Parametrise a test over the grading results of the sample and dirty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def cohort_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Cohort]:
    """Return a factory that builds a cohort from lists of rows, keyed by table name."""
    return lambda **tables: read_cohort(
        spark, made_up.write_tables(tmp_path_factory.mktemp("cohort"), tables)
    )
