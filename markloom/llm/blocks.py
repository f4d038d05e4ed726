"""Run vectorized code on blocks of rows in Spark tasks, so memory usage is independent of partition size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from markloom.llm.words import lengths_to_offsets, run_starts
from markloom.workspace import ship_library

# Target bytes of text per block. Texts are never split, so a block's last text may exceed the limit.
BLOCK_BYTES = 1 << 20

Columns = Sequence[np.ndarray | pa.Array | list]


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices whose sizes sum to approximately ``limit``."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // limit)
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of rows with approximately ``limit`` bytes in the given string or binary column."""
    for batch in batches:
        for row_slice in slice_by_size(_byte_lengths(batch[column]), limit):
            yield batch[row_slice]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields sequences of columns in ``schema`` order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                _to_arrow_array(column, arrow_type)
                for column, arrow_type in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def map_text_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    limit: int = BLOCK_BYTES,
) -> DataFrame:
    """Split rows into blocks by ``text`` size and map each block to output columns with ``func``."""
    return map_partitions(
        df, lambda batches: map(func, iter_blocks(batches, "text", limit)), schema
    )


def map_text_column(
    df: DataFrame, func: Callable[[pa.Array], np.ndarray | pa.Array], return_type: str
) -> Column:
    """Map each ``text`` to a ``return_type`` value with an Arrow UDF. No other column is serialized to Python."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            _to_arrow_array(func(texts[block]), arrow_type)
            for block in slice_by_size(_byte_lengths(texts), BLOCK_BYTES)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    ship_library(df.sparkSession)
    return arrow_udf(process_batch, data_type)(col("text").cast("string"))


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def _to_arrow_array(
    column: np.ndarray | pa.Array | list, arrow_type: pa.DataType
) -> pa.Array:
    return (
        column.cast(arrow_type)
        if isinstance(column, pa.Array)
        else pa.array(column, arrow_type)
    )
