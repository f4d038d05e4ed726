"""Read and write CSV files with headers, preserving values across a round trip.

The only exception is the empty string, which is indistinguishable from null in CSV and is read as null.
"""

import csv
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    expr,
    min_by,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from markloom.operators.columns import (
    ColumnRules,
    apply_rules,
    normalise_headers,
    quoted,
)
from markloom.sources.csv_records import is_blank, has_unclosed_quote, split_at_records
from markloom.sources.filesystem import InputError, list_names, rename, require_path
from markloom.trace import NO_TRACE, Trace
from markloom.workspace import run_concurrently

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
OUTPUT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*[-.]c(\d+)(\.csv.*)")


class CsvSource:
    """A CSV file, or a folder of part files with the same header, whose columns are resolved by header name.

    Outside quotes, any mix of LF, CRLF and CR terminates records, and blank lines are skipped. Inside quotes, line
    breaks are part of the value. In both cases, a file of any size can be read in parallel by multiple tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        aliases: Mapping[str, str] | None = None,
        plain_header: str | None = None,
    ) -> None:
        """Scan the input for its header and for multiline records, which Spark's reader cannot split.

        If every record is known to be a single line, pass the header line as ``plain_header`` to skip the scan.
        Columns are named by `normalise_headers`, which rejects colliding headers.
        """
        require_path(spark, path)
        self._spark = spark
        self.path = path
        header, self._spans_lines = (
            (plain_header, False) if plain_header else _first_look(spark, path)
        )
        if header is None:
            raise InputError(f"{path} has no header.")
        self._files, header = (
            split_at_records(spark, path) if self._spans_lines else (path, header)
        )
        self.headers = next(csv.reader([header]))
        try:
            self.columns = normalise_headers(self.headers, aliases)
        except ValueError as error:
            raise InputError(f"{path}: {error}") from error

    def require(self, columns: Iterable[str]) -> None:
        missing = [name for name in columns if name not in self.columns]
        if missing:
            raise InputError(
                f"{self.path} lacks the columns {missing}; its headers are {self.headers}."
            )

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the columns in ``schema`` using its order and types, or all columns with inferred types if omitted.

        The job fails on a value that cannot be parsed as its type or a part file with a mismatched header.
        """
        if schema is None:
            return self._reader().csv(self._files, inferSchema=True).toDF(*self.columns)
        target_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        records = self.read_as_headed(
            {field.name: field.dataType for field in target_schema}
        )
        return records.toDF(*self.columns).selectExpr(*map(quoted, target_schema.names))

    def read_as_headed(self, types: Mapping[str, DataType]) -> DataFrame:
        """Read all columns with their original header names. Columns not in ``types`` are read as strings."""
        self.require(types)
        fields = [
            StructField(header, types.get(name, StringType()))
            for header, name in zip(self.headers, self.columns)
        ]
        return self._reader().csv(self._files, StructType(fields), mode="FAILFAST")

    def _reader(self) -> DataFrameReader:
        multiline_options = (
            {"multiLine": True, "lineSep": "\n"} if self._spans_lines else {}
        )
        return self._spark.read.options(
            **CSV_OPTIONS, **multiline_options, enforceSchema=False
        )


def _first_look(spark: SparkSession, path: str) -> tuple[str | None, bool]:
    """Return the first non-blank line of one of the files and whether any record spans multiple lines."""
    line = col("value")
    lines = spark.read.text(path).withColumn("place", monotonically_increasing_id())
    is_header_candidate = expr("_metadata.file_block_start = 0") & ~is_blank(line)
    first_line = min_by(line, when(is_header_candidate, col("place")))
    return tuple(lines.agg(first_line, count_if(has_unclosed_quote(line)) > 0).first())


def load_csv(
    spark: SparkSession,
    path: str,
    rules: ColumnRules = (),
    schema: StructType | str | None = None,
    aliases: Mapping[str, str] | None = None,
    trace: Trace = NO_TRACE,
) -> DataFrame:
    """Read a CSV with a header and apply the column rules in order. The call is traced under ``path``.

    Rules and schema use normalised names: the header ``Email Address`` becomes the column ``email_address``.
    """
    call = trace.call(path, path=path, rules=rules, schema=schema, aliases=aliases)
    return apply_rules(
        call.step("read", CsvSource(spark, path, aliases).read(schema)), rules, call
    )


@contextmanager
def reporting_unreadable_input() -> Iterator[None]:
    """Wrap a Spark action, converting failures from unreadable files or invalid values to a concise `InputError`."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        error_match = re.search(
            r"\[(?:FAILED_READ_FILE|USER_RAISED_EXCEPTION)[.\w]*\] (.*?) *SQLSTATE",
            str(error),
        )
        if error_match is None:
            raise
        causes = re.findall(r"^Caused by: \S+ (.*)", str(error), re.MULTILINE)
        raise InputError(" ".join([error_match[1], *causes[-1:]])) from error


def with_headers(rows: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Select and rename columns in the order of ``headers``, a mapping from output header to column name."""
    return rows.select(*headers.values()).toDF(*headers)


def contains_line_break(rows: DataFrame) -> Column:
    """Return a predicate matching rows that would be written as multiline records."""
    string_columns = [quoted(name) for name, dtype in rows.dtypes if dtype == "string"]
    return concat_ws("", *string_columns).rlike(r"[\r\n]")


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that includes a header and overwrites any existing or partial output."""
    options = {
        **CSV_OPTIONS,
        "emptyValue": "",
        "timestampFormat": OUTPUT_TIMESTAMP_FORMAT,
    }
    return (
        rows.write.format("csv")
        .options(**options, partitionOverwriteMode="static")
        .mode("overwrite")
    )


def write_csv(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a folder of part files. With ``single_file``, one task writes while upstream stages stay parallel."""
    csv_writer(rows.repartition(1) if single_file else rows).save(path)


def pad_part_numbers(spark: SparkSession, folder: str) -> None:
    """Zero-pad the numbers in newly written part file names so that they sort in row order for any file count.

    Spark pads the task number to five digits and the per-task file counter to three. Neither can exceed ten digits.
    """
    matches = filter(None, map(_PART_FILE_PATTERN.fullmatch, list_names(spark, folder)))
    renames = {
        match[0]: f"part-{int(match[1]):010d}-{int(match[2]):010d}{match[3]}"
        for match in matches
    }
    run_concurrently(
        spark,
        [
            partial(rename, spark, f"{folder}/{old}", f"{folder}/{new}")
            for old, new in renames.items()
        ],
    )
