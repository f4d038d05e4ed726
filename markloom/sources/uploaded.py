"""Read uploaded course files as rows of ``course_folder, file_name, modified_at, csv_text``."""

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, regexp_replace, substring_index

from markloom.operators.skew import repartition_for_parallelism
from markloom.sources.filesystem import resolve_arrow_path, qualify_path, require_path
from markloom.sources.tables import SCHEMAS
from markloom.workspace import literal_table, ship_library, stage_table

# A task emits a record batch once its buffered file contents reach this many bytes.
BATCH_BYTES = 8 << 20

_ENTRY_SCHEMA = "path string, is_file boolean, modified_at timestamp"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_file": pa.bool_(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read uploads from a Parquet table if ``path`` ends in ``.parquet``, otherwise from a tree of course folders.

    In a tree, each course is named by its folder path relative to ``path``, and all files are included. Spark's file
    listing skips empty files and names starting with ``_`` or ``.``, so tasks list and read the tree directly.
    """
    require_path(spark, path)
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["course_files"]).parquet(path)
    ship_library(spark)
    root = qualify_path(spark, path)
    root_entries = _expand_folders(
        literal_table(spark, [("", False, None)], _ENTRY_SCHEMA), root, recursive=False
    )
    files = _expand_folders(
        repartition_for_parallelism(root_entries, ["path"]), root, recursive=True
    ).filter("is_file")
    uploads = _with_content(repartition_for_parallelism(files, ["path"]), root).select(
        regexp_replace("path", r"/?[^/]*\z", "").alias("course_folder"),
        substring_index("path", "/", -1).alias("file_name"),
        "modified_at",
        make_valid_utf8(col("content").cast("string")).alias("csv_text"),
    )
    return stage_table(uploads, "uploads")


def _expand_folders(entries: DataFrame, root: str, recursive: bool) -> DataFrame:
    """Replace each folder in ``entries`` with a listing of its contents. Paths are relative to ``root``."""

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base_path = resolve_arrow_path(root)
        for batch in batches:
            yield batch.filter(batch["is_file"]).cast(_ENTRY_ARROW_SCHEMA)
            for folder in (
                entry["path"] for entry in batch.to_pylist() if not entry["is_file"]
            ):
                listing = arrow_fs.get_file_info(
                    fs.FileSelector(
                        posixpath.join(base_path, folder), recursive=recursive
                    )
                )
                paths = [posixpath.relpath(info.path, base_path) for info in listing]
                columns = [
                    paths,
                    [info.is_file for info in listing],
                    [info.mtime for info in listing],
                ]
                yield pa.record_batch(columns, schema=_ENTRY_ARROW_SCHEMA)

    return entries.mapInArrow(list_entries, _ENTRY_SCHEMA)


def _with_content(files: DataFrame, root: str) -> DataFrame:
    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base_path = resolve_arrow_path(root)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for stop, path in enumerate(batch["path"].to_pylist(), 1):
                with arrow_fs.open_input_stream(
                    posixpath.join(base_path, path), compression=None
                ) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BATCH_BYTES or stop == len(batch):
                    yield batch[stop - len(contents) : stop].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return files.mapInArrow(read_contents, f"{_ENTRY_SCHEMA}, content binary")
