"""Base class for streaming tables, which merge each micro-batch into a target table exactly once."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from markloom.sources.buckets import read_buckets, write_buckets
from markloom.sources.filesystem import InputError, exists
from markloom.sources.keyed_table import KeyedTable
from markloom.workspace import save_table, create_staging_folder, temporary_tables


class LiveTable(ABC):
    """A table maintained by a streaming query. The table and the query's checkpoint are stored under one folder.

    The batch ID is used as the table version, which makes merges idempotent. Spark replays an interrupted batch with
    the same ID and rows, so after a restart it is either merged for the first time or skipped as already committed.
    """

    keys: list[str]
    schema: str

    def __init__(self, source: DataFrame, folder: str) -> None:
        self.source = source
        self.folder = folder
        self.columns = StructType.fromDDL(self.schema).names
        self.table = KeyedTable(
            source.sparkSession, f"{folder}/table", self.keys, self.schema
        )

    @abstractmethod
    def updates(self) -> DataFrame:
        """Build the streaming DataFrame. For aggregations, each micro-batch contains only the updated groups."""

    def prepare(self) -> None:
        """Run the setup shared by all micro-batches, once per query start."""

    def rows_to_merge(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to upsert for one micro-batch of `updates`."""
        return batch_df

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self.table.read()

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if none is given."""
        checkpoint_path = f"{self.folder}/progress"
        if self.table.version() >= 0 and not exists(self.table.spark, checkpoint_path):
            raise InputError(
                f"{checkpoint_path} is missing, so the stream cannot tell what its table already holds."
            )
        self.prepare()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.updates()
            .writeStream.outputMode("update")
            .foreachBatch(self._merge)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=checkpoint_path)

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the table."""
        self.start().awaitTermination()
        return self.read()

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize an intermediate result for reuse until the micro-batch is merged.

        It is read back in the main session, because Spark may disable adaptive query execution in the stream's session.
        """
        path = create_staging_folder(self.table.spark, name)
        return self.table.spark.read.schema(save_table(df, path).schema).parquet(path)

    def stage_fixed(self, df: DataFrame, key: str) -> DataFrame:
        """Stage a static table bucketed by ``key``, so that each micro-batch reads only the buckets for its keys."""
        return write_buckets(
            read_buckets(df),
            [key],
            create_staging_folder(self.table.spark, f"by-{key}"),
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.version():
            with temporary_tables():
                self.table.merge(self.rows_to_merge(batch_df, batch_id), batch_id)
        else:
            # A replayed batch must still be evaluated, or the aggregation state will not advance.
            batch_df.write.save(format="noop", mode="append")
