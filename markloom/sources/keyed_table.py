"""Upserts by key on plain Parquet, for clusters without a table format that supports ``MERGE``."""

import re
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from markloom.sources.buckets import read_buckets, write_buckets
from markloom.sources.filesystem import ManagedFolder, create_file, exists, list_names
from markloom.workspace import literal_table

_COMMITTED = "_COMMITTED"
_VERSION_COLUMN = "table_version"


class _Part(NamedTuple):
    version: int
    is_snapshot: bool
    path: str


class KeyedTable:
    """A single-writer table with one row per non-null key.

    A merge writes only the changed rows to a new version folder, which becomes visible once its commit marker exists.
    An interrupted merge therefore leaves the previous version readable. Every ``snapshot_every`` merges, the table
    is compacted into a full snapshot, bucketed by key, to keep reads fast.

    Versions from the second most recent snapshot onwards are readable. Older folders are deleted if this instance
    wrote them; cleaning up folders from earlier runs is left to the table's owner.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        schema: str | None = None,
        snapshot_every: int = 16,
    ) -> None:
        """Pass ``schema`` to make the table readable before its first merge."""
        self.spark = spark
        self.path = path
        self.keys = keys
        self._schema = schema
        self._snapshot_every = snapshot_every
        self._written: dict[int, ManagedFolder] = {}

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        parts = self._live_parts()
        return parts[-1].version if parts else -1

    def read(
        self, as_of: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table at the latest version or at ``as_of``, optionally filtered to the given ``keys``.

        The result is isolated from later merges and remains readable until two more snapshots have been written.
        """
        if as_of is not None and as_of < self._oldest_version():
            raise ValueError(f"Version {as_of} of {self.path} is no longer kept.")
        parts = self._live_parts(as_of)
        if not parts:
            if self._schema is None:
                raise FileNotFoundError(f"There is no table at {self.path}.")
            return literal_table(self.spark, [], self._schema)
        snapshot, *deltas = parts
        lookup_keys = keys and keys.select(self.keys)
        snapshot_rows = read_buckets(self._scan([snapshot]), lookup_keys).drop(
            _VERSION_COLUMN
        )
        if not deltas:
            return snapshot_rows
        latest_row = max_by(struct(*snapshot_rows.columns), _VERSION_COLUMN).alias(
            "row"
        )
        latest_changes = (
            read_buckets(self._scan(deltas), lookup_keys)
            .groupBy(*self.keys)
            .agg(latest_row)
        )
        return self._overlay(snapshot_rows, latest_changes.select("row.*"))

    def merge(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows``, which must have unique keys. Does nothing if ``version`` is not newer than the latest."""
        parts = self._live_parts()
        latest_version = parts[-1].version if parts else -1
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        is_snapshot = not 0 < len(parts) < self._snapshot_every
        if parts and is_snapshot:
            rows = self._overlay(self.read(), rows)
        folder = (
            f"{self.path}/{version:012d}-{'snapshot' if is_snapshot else 'changes'}"
        )
        if not exists(self.spark, folder):
            self._written[version] = ManagedFolder(self.spark, folder)
        versioned_rows = rows.withColumn(_VERSION_COLUMN, lit(version).cast("bigint"))
        if is_snapshot:
            write_buckets(versioned_rows, self.keys, folder)
        else:
            versioned_rows.write.parquet(folder, mode="overwrite")
        create_file(self.spark, f"{folder}/{_COMMITTED}")
        if parts and is_snapshot:
            for expired_version in [v for v in self._written if v < parts[0].version]:
                self._written.pop(expired_version).remove()

    def _oldest_version(self) -> int:
        """Return the retention cutoff: the second most recent snapshot's version, or -1 if that is missing or 0."""
        snapshots = (part for part in reversed(self._all_parts()) if part.is_snapshot)
        recent_versions = [
            part.version for part in islice(filter(self._is_finished, snapshots), 2)
        ]
        return (
            recent_versions[1]
            if len(recent_versions) == 2 and recent_versions[1] > 0
            else -1
        )

    def _is_finished(self, part: _Part) -> bool:
        return exists(self.spark, f"{part.path}/{_COMMITTED}")

    def _overlay(self, rows: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            rows.join(updates, self.keys, "left_anti")
            .unionByName(updates)
            .select(rows.columns)
        )

    def _scan(self, parts: list[_Part]) -> DataFrame:
        reader = (
            self.spark.read.schema(f"{self._schema}, {_VERSION_COLUMN} bigint")
            if self._schema
            else self.spark.read
        )
        return reader.parquet(*(part.path for part in parts))

    def _live_parts(self, as_of: int | None = None) -> list[_Part]:
        """Return the latest committed snapshot and the committed deltas after it, oldest first."""
        parts: list[_Part] = []
        for part in reversed(self._all_parts()):
            if (as_of is None or part.version <= as_of) and self._is_finished(part):
                parts.insert(0, part)
                if part.is_snapshot:
                    break
        return parts

    def _all_parts(self) -> list[_Part]:
        matches = (
            re.fullmatch(r"(\d+)-(snapshot|changes)", name)
            for name in list_names(self.spark, self.path)
        )
        return [
            _Part(int(match[1]), match[2] == "snapshot", f"{self.path}/{match[0]}")
            for match in matches
            if match
        ]
