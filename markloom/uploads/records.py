"""Parse uploaded CSV text into a header and records.

Parsing a line costs far more than shuffling it, and file sizes are skewed: one file may be larger than thousands
of others combined. Files are therefore split into blocks of lines and repartitioned evenly. Values that depend only
on the header are then computed once per block, before its lines are exploded.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_repeat,
    array_size,
    col,
    concat,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from markloom.functions.csv_text import (
    field_at,
    has_valid_quoting,
    normalise_header,
    split_fields,
    split_lines,
)
from markloom.functions.generators import pushdown_barrier, posexplode_unfiltered
from markloom.operators.skew import repartition_for_parallelism

FILE_KEY_COLUMNS = ("course_folder", "file_name")
LINES_PER_BLOCK = 500


def filter_csv_files(files: DataFrame) -> DataFrame:
    return files.filter(col("file_name").endswith(".csv"))


def filter_files_by_name(files: DataFrame, *names: str) -> DataFrame:
    return files.filter(col("file_name").isin(*names))


def parse_header_names(files: DataFrame) -> DataFrame:
    """Return each file's normalised header ``names``, or null if it has no valid header."""
    return _with_header_line(files).select(
        *FILE_KEY_COLUMNS, _normalised_header_names().alias("names")
    )


def split_into_line_blocks(files: DataFrame) -> DataFrame:
    """Split files into blocks with ``body`` lines, a ``lines_before`` offset, ``header`` fields and their ``names``.

    A file with a valid header produces at least one block. Other files produce none.
    """

    def build_block(lines_before: Column) -> Column:
        body = F.slice("lines", lines_before + 1, LINES_PER_BLOCK)
        return struct(lines_before.alias("lines_before"), body.alias("body"))

    header_line_no = array_position("lines", col("header_line")).cast("int")
    offsets = sequence(header_line_no, array_size("lines"), lit(LINES_PER_BLOCK))
    blocks = _with_header_line(files).select(
        *FILE_KEY_COLUMNS, "header_line", inline(transform(offsets, build_block))
    )
    return (
        repartition_for_parallelism(blocks, [*FILE_KEY_COLUMNS, "lines_before"])
        .withColumns(
            {
                "header": split_fields(col("header_line")),
                "names": _normalised_header_names(),
            }
        )
        .drop("header_line")
    )


def _with_header_line(files: DataFrame) -> DataFrame:
    """Return each file's ``lines`` and ``header_line``: the first non-empty line, or null if it is badly quoted."""
    first_line = col("first_line")
    return (
        files.select(*FILE_KEY_COLUMNS, split_lines(col("csv_text")).alias("lines"))
        .withColumn("first_line", get(array_remove("lines", ""), 0))
        .withColumn("header_line", when(has_valid_quoting(first_line), first_line))
    )


def _normalised_header_names() -> Column:
    return split_fields(normalise_header(col("header_line")))


def _explode_body_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per non-empty ``line``, with its ``line_no`` in the file."""
    return (
        blocks.select("*", posexplode_unfiltered("body").alias("line_no", "line"))
        .filter("line <> ''")
        .withColumn("line_no", col("lines_before") + col("line_no") + 1)
        .drop("body")
    )


def parse_named_records(blocks: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse validly quoted lines from `split_into_line_blocks` into ``fields`` and a column per header in ``columns``.

    For duplicate headers, the first occurrence is used. Missing headers and empty fields produce null.
    """
    line = col("line")
    positions = {
        f"{column}_at": array_position("names", name).cast("int")
        for name, column in columns.items()
    }
    return (
        _explode_body_lines(blocks.withColumns(positions))
        .filter(has_valid_quoting(line))
        .withColumn("fields", pushdown_barrier(split_fields(line)))
        .withColumns(
            {
                column: field_at("fields", col(f"{column}_at"))
                for column in columns.values()
            }
        )
        .drop(*positions)
    )


def parse_all_records(files: DataFrame) -> DataFrame:
    """Parse each line after a valid header into a ``parse_status`` and fields padded or truncated to header width."""
    line = col("line")
    fields = col("fields")
    width = col("width")
    blocks = split_into_line_blocks(filter_csv_files(files)).withColumn(
        "width", array_size("header")
    )
    status = (
        when(isnull(fields), "bad_quoting")
        .when(array_size(fields) < width, "short")
        .when(array_size(fields) > width, "long")
        .otherwise("ok")
    )
    resized_fields = F.slice(concat(fields, array_repeat(lit(""), width)), 1, width)
    values = transform(resized_fields, lambda field: when(field != "", field))
    return (
        _explode_body_lines(blocks)
        .withColumn("fields", when(has_valid_quoting(line), split_fields(line)))
        .select(
            *FILE_KEY_COLUMNS,
            "line_no",
            status.alias("parse_status"),
            values.alias("field_values"),
        )
    )


def badly_quoted_lines(files: DataFrame) -> DataFrame:
    """Return the ``line_no`` and text of every line with invalid quoting, including headers."""
    text = col("csv_text")
    return (
        files.filter(text.contains('"'))
        .select(
            *FILE_KEY_COLUMNS, posexplode(split_lines(text)).alias("line_no", "line")
        )
        .filter(~has_valid_quoting(col("line")))
        .withColumn("line_no", col("line_no") + 1)
    )
