"""File operations that work on any file system Spark is configured to access."""

from contextlib import closing
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession


class InputError(ValueError):
    """A required file, column or value is missing or cannot be read."""


def require_path(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise InputError(f"Required input {path} is missing.")


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not hadoop_fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in hadoop_fs.listStatus(hadoop_path)
    )


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file. Fails if it already exists."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(hadoop_fs.create(hadoop_path, False)) as stream:
        stream.write(content)


class ManagedFolder:
    """A folder created by this run at a previously unused path. Only managed folders can be deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._system, self._location = _resolve_hadoop_path(spark, path)
        if self._system.exists(self._location) or not self._system.mkdirs(
            self._location
        ):
            raise OSError(f"Could not create {path} as a new folder.")

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Fails if the target already exists."""
    hadoop_fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if hadoop_fs.exists(target_path) or not hadoop_fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}.")


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a `qualify_path` result, which is unescaped and uses ``s3a`` for S3."""
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
