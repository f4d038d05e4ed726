"""Split multiline CSV files into records in parallel, without reading a whole file in a single task.

Whether a line ends inside a quoted field depends only on its text and on whether it started inside one. Each task
computes the quote state across its file block for both possible initial states. The per-block summaries, one row
each, are then combined in file order to resolve the actual initial state of every block.
"""

import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    last,
    lead,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    shiftleft,
    sort_array,
    spark_partition_id,
    split,
    struct,
    translate,
    when,
)

from markloom.sources.filesystem import InputError
from markloom.workspace import stage_table, create_staging_folder, temporary_tables

# A quote opens a quoted field only at the start of the field. Possessive quantifiers keep matching linear in time.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)
_BLOCK_KEYS = ["file", "block"]


def is_blank(line: Column) -> Column:
    """Return whether Spark's CSV reader would skip the line as blank."""
    return ~line.rlike(r"[^\x00-\x20]")


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the line ends inside a quoted field, assuming it starts a record."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def split_at_records(spark: SparkSession, path: str) -> tuple[str, str]:
    """Copy the records at ``path`` into many small files, each with the header, LF line endings and no blank lines.

    Returns the staging folder and the header text.
    """
    staging_folder = create_staging_folder(
        spark, "records-of-" + re.sub(r"\W", "_", posixpath.basename(path.rstrip("/")))
    )
    with temporary_tables():
        records = stage_table(
            _assemble_records(_read_lines(spark, path)).filter(~is_blank(col("text"))),
            "csv-records",
        )
        first_records = records.groupBy("file").agg(
            F.min(struct("record", "text")).alias("first")
        )
        headers = stage_table(first_records.select("file", "first.*"), "csv-headers")
        distinct_headers = (
            headers.groupBy(lower(translate("text", '"', "")))
            .agg(F.min("text").alias("text"))
            .take(2)
        )
        if len(distinct_headers) > 1:
            raise InputError(
                f"The files of {path} have different headers: {[row.text for row in distinct_headers]}."
            )
        header = distinct_headers[0].text

        # Replace each header with a null placeholder so that a file is written even if there are no data records.
        body = records.join(headers, ["file", "record"], "left_anti").unionByName(
            headers.drop("text"), True
        )
        is_first_in_partition = monotonically_increasing_id() == shiftleft(
            spark_partition_id().cast("bigint"), 33
        )
        text = concat_ws("\n", when(is_first_in_partition, header), "text")
        body.select(text).write.mode("overwrite").option("maxRecordsPerFile", 0).text(
            staging_folder
        )
    return staging_folder, header


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their terminators and flag whether each ends inside a quoted field.

    ``if_closed`` assumes that the line starts outside a quoted field, and ``if_open`` that it starts inside one.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        explode(split(concat("value", lit("\n")), r"(?<=\r)(?!\n)")).alias("text"),
    )
    text = col("text")
    return lines.withColumns(
        {
            "place": monotonically_increasing_id(),
            "if_closed": has_unclosed_quote(text),
            "if_open": has_unclosed_quote(concat(lit('"'), text)),
        }
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Group lines into records: ``file``, ``record`` index in the file, and ``text`` without the final terminator."""
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("place")
    lines = _accumulate_quote_state(lines, block_window)
    running_counts = {
        f"ends_{state}": count_if(~col(state)).over(block_window)
        for state in ("if_closed", "if_open")
    }
    lines = stage_table(lines.withColumns(running_counts), "csv-lines")

    index_in_block = "if(begins_open, ends_if_open - int(NOT if_open), ends_if_closed - int(NOT if_closed))"
    indexed_lines = lines.join(_blocks(lines), _BLOCK_KEYS).withColumn(
        "record", expr(f"records_before + {index_in_block}")
    )
    record_text = array_join(
        sort_array(collect_list(struct("block", "place", "text")))["text"], ""
    )
    return indexed_lines.groupBy("file", "record").agg(
        regexp_replace(record_text, r"(\r\n|\n|\r)\z", "").alias("text")
    )


def _blocks(lines: DataFrame) -> DataFrame:
    """Return each block's initial quote state (``begins_open``) and how many of its file's records end before it."""
    file_window = Window.partitionBy("file").orderBy("block")
    state_columns = ("if_closed", "if_open", "ends_if_closed", "ends_if_open")
    blocks = _accumulate_quote_state(
        lines.groupBy(*_BLOCK_KEYS).agg(
            *(max_by(name, "place").alias(name) for name in state_columns)
        ),
        file_window,
    )
    record_count = expr("if(begins_open, ends_if_open, ends_if_closed)")
    blocks = blocks.withColumn(
        "begins_open", lag("if_closed", default=False).over(file_window)
    ).select(
        *_BLOCK_KEYS,
        "begins_open",
        (F.sum(record_count).over(file_window) - record_count).alias("records_before"),
        (col("if_closed") & isnull(lead("block").over(file_window))).alias(
            "never_closed"
        ),
    )
    blocks = stage_table(blocks, "csv-blocks")
    if (unclosed_block := blocks.filter("never_closed").first()) is not None:
        raise InputError(
            f"{unclosed_block.file} has a quoted field that is never closed."
        )
    return blocks


def _accumulate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's ``if_closed`` and ``if_open`` with the cumulative quote state up to and including that row.

    A row preserves the state, toggles it, or resets it to a constant. The cumulative state is therefore the state at
    the last reset (or the initial state), inverted once for every toggle since then.
    """
    if_closed = col("if_closed")
    if_open = col("if_open")
    flipped = col("flipped")
    parity_df = df.withColumn(
        "flipped", count_if(if_closed & ~if_open).over(window) % 2 == 1
    )
    reset_state = last(
        when(if_closed == if_open, if_closed != flipped), ignorenulls=True
    ).over(window)
    base_states = {
        "if_closed": coalesce(reset_state, lit(False)),
        "if_open": coalesce(reset_state, lit(True)),
    }
    return parity_df.withColumns(
        {name: state != flipped for name, state in base_states.items()}
    ).drop("flipped")
