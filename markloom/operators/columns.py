"""Helpers for naming, selecting and reshaping the columns of wide tables."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, stack

from markloom.trace import NO_OP_CALL, Call

ColumnRules = Mapping[str, Column] | Iterable[tuple[str, Column]]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def columns_by_name(df: DataFrame) -> dict[str, Column]:
    """Return all columns keyed by name, in schema order."""
    return {name: col(quoted(name)) for name in df.columns}


def normalise_headers(
    headers: Sequence[str], aliases: Mapping[str, str] | None = None
) -> list[str]:
    """Convert headers to column names: ``Homework 1 - Max Points`` becomes ``homework_1_max_points``.

    ``aliases`` overrides the names of specific headers, matched case-insensitively.
    """
    normalised_aliases = {
        _normalise_column_name(header): name for header, name in (aliases or {}).items()
    }
    names = [
        normalised_aliases.get(name, name)
        for name in map(_normalise_column_name, headers)
    ]
    name_counts = Counter(names)
    colliding = [
        header for header, name in zip(headers, names) if name_counts[name] > 1
    ]
    if colliding:
        raise ValueError(f"These headers become the same column name: {colliding}")
    return names


def _normalise_column_name(header: str) -> str:
    return header.lower().replace(" ", "_").replace("_-_", "_")


def match_column_names(names: Iterable[str], pattern: str) -> list[str]:
    """Return the names that fully match ``pattern``, sorted numerically so that 10 follows 9."""
    matching = [name for name in names if re.fullmatch(pattern, name)]
    return sorted(
        matching, key=lambda name: ([int(n) for n in re.findall(r"\d+", name)], name)
    )


def apply_rules(
    df: DataFrame, rules: ColumnRules, call: Call = NO_OP_CALL
) -> DataFrame:
    """Replace or append one column per rule, in order, so that later rules see the results of earlier ones."""
    for name, expression in rules.items() if isinstance(rules, Mapping) else rules:
        df = call.step(name, df.withColumn(name, expression))
    return df


def to_long(
    df: DataFrame,
    id_columns: Sequence[Column | str],
    names: Sequence[str],
    entries: Sequence[Sequence[Column | str]],
) -> DataFrame:
    """Unpivot each row into one row per entry. Each entry has one expression per output column in ``names``."""
    return df.select(
        *id_columns,
        stack(lit(len(entries)), *chain.from_iterable(entries)).alias(*names),
    )


def pivot_max_by_label(
    label_column: str, value_column: str, names: Mapping[int | str, str]
) -> list[Column]:
    """Build conditional aggregates that pivot each label's maximum value into the column given by ``names``.

    These need one shuffle after map-side aggregation, whereas ``pivot`` needs two and outer joins need one per label.
    """
    return [
        expr(f"max(if({label_column} = {label!r}, {value_column}, NULL)) AS {name}")
        for label, name in names.items()
    ]


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, so that a report over unpivoted columns lists every column even for empty input."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )


def filter_non_empty(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null or an empty string."""
    return df.filter(" AND ".join(f"{quoted(name)} <> ''" for name in columns))
