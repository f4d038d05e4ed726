"""Stage intermediate results on shared storage so they survive executor loss, and run Spark actions concurrently."""

import atexit
import io
import logging
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from markloom.sources.filesystem import ManagedFolder, create_file

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 12
# Number of shuffle partitions combined into each task and output file when staging a compacted table.
PARTITIONS_PER_FILE = 12

Result = TypeVar("Result")

# The tables staged inside the innermost `temporary_tables` block, if there is one.
_staged_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "temporary_tables", default=None
)
_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured for intermediate results.

    Only local mode may fall back to a temporary folder, which is deleted when the Python process exits.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="markloom-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/markloom/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, label: str
) -> str:
    """Return ``output_folder`` if given, otherwise a new path in the shared folder."""
    folder = output_folder or new_scratch_path(spark, label)
    log.info("Writing %s to %s", label, folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that later actions don't recompute their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows``, compressed, on the executors' local disks for the duration of the block.

    This is cheaper than staging and suits rows read directly from a file, where a lost partition is simply re-read.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a Parquet table, overwriting any existing one, and read it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` like `checkpoint`, but give later plans accurate size statistics and column pruning.

    The table is deleted when the enclosing `temporary_tables` block exits, or at application exit if there is none.
    """
    return save_table(rows, create_staging_folder(rows.sparkSession, label))


def stage_compact(rows: DataFrame, label: str) -> DataFrame:
    """Coalesce before `stage_table` to avoid small files. Use for small results whose final stage is cheap.

    That stage runs one task per file. Each task processes its partitions sequentially, so it needs no extra memory.
    """
    return stage_table(rows.coalesce(_compact_file_count(rows.sparkSession)), label)


def stage_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Stage the result of ``compute`` in a small number of files, and delete any intermediate tables it staged.

    The final stage may be expensive despite its small output, so it keeps its full parallelism: tasks can be load
    balanced, and a failed one is quick to retry. Only the result rows are shuffled into the output files.
    """
    path = create_staging_folder(spark, label)
    with temporary_tables():
        return save_table(compute().repartition(_compact_file_count(spark)), path)


def _compact_file_count(spark: SparkSession) -> int:
    n_files = int(spark.conf.get("spark.sql.shuffle.partitions")) // PARTITIONS_PER_FILE
    return max(n_files, spark.sparkContext.defaultParallelism)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables staged inside the block when it exits."""
    folders: list[ManagedFolder] = []
    token = _staged_folders.set(folders)
    try:
        yield
    finally:
        _staged_folders.reset(token)
        for folder in folders:
            folder.remove()


def create_staging_folder(spark: SparkSession, label: str) -> str:
    """Create a folder with the same lifetime as a staged table."""
    folder = ManagedFolder(spark, new_scratch_path(spark, label))
    if (folders := _staged_folders.get()) is None:
        folder.remove_at_exit()
    else:
        folders.append(folder)
    return folder.path


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so that Python tasks can import it even if it is not installed."""
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        # If the package is not a directory, it was loaded from an archive that Spark already distributes.
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        with zipfile.ZipFile(
            buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED
        ) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = ManagedFolder(spark, new_scratch_path(spark, "library"))
        folder.remove_at_exit()
        path = f"{folder.path}/markloom-{uuid.uuid4().hex}.zip"
        create_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(app_id)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of literals. Using Arrow embeds the data in the plan and avoids Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave executors idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
