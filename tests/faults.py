"""Fault injection: simulate a crash after a table's new rows are written but before they are committed."""

from contextlib import AbstractContextManager
from unittest.mock import patch

from pyspark.sql import SparkSession

from markloom.sources import filesystem, keyed_table


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


def crash_before_commit(table_name: str = "") -> AbstractContextManager:
    """While active, raise `SimulatedCrash` on every merge into a table whose path contains ``table_name``."""

    def create_file_or_crash(spark: SparkSession, path: str) -> None:
        if table_name in path:
            raise SimulatedCrash("stopped on purpose")
        filesystem.create_file(spark, path)

    return patch.object(keyed_table, "create_file", create_file_or_crash)
