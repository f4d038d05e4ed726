"""Streaming tables built from the correction log, whose records can be late, out of order or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    date_from_unix_date,
    floor,
    isnull,
    unix_micros,
    unix_seconds,
)

from markloom.plans.corrections import extract_cell_changes
from markloom.streaming.live_table import LiveTable

SECONDS_PER_DAY = 24 * 3_600
# A correction is late if it is logged more than a day after it was made.
LATENESS_THRESHOLD_MICROSECONDS = SECONDS_PER_DAY * 1_000_000


class LiveLatestCorrections(LiveTable):
    """The latest correction for each sheet cell. Corrections with null values are kept because they clear the cell."""

    keys = ["sid", "target_column"]
    schema = (
        "sid string, target_column string, correction_id bigint, new_points int, new_text string, "
        "changed_at timestamp"
    )

    def updates(self) -> DataFrame:
        latest_changes = (
            extract_cell_changes(self.source)
            .groupBy(*self.keys)
            .agg(F.max("change").alias("winner"))
        )
        return latest_changes.select(*self.keys, "winner.*")


class LiveDailyCorrectionCounts(LiveTable):
    """Correction counts per UTC change date and sheet column. Every ID is kept in state for deduplication."""

    keys = ["change_day", "target_column"]
    schema = "change_day date, target_column string, n_corrections bigint, n_cleared bigint, n_late bigint"

    def updates(self) -> DataFrame:
        utc_day = floor(unix_seconds("changed_at") / SECONDS_PER_DAY).cast("int")
        delay_micros = unix_micros("logged_at") - unix_micros("changed_at")
        corrections = self.source.select(
            "correction_id",
            date_from_unix_date(utc_day).alias("change_day"),
            "target_column",
            (isnull("new_points") & isnull("new_text")).alias("cleared"),
            (delay_micros > LATENESS_THRESHOLD_MICROSECONDS).alias("late"),
        )
        return (
            corrections.dropDuplicates(["correction_id"])
            .groupBy(*self.keys)
            .agg(
                count("*").alias("n_corrections"),
                count_if("cleared").alias("n_cleared"),
                count_if("late").alias("n_late"),
            )
        )
