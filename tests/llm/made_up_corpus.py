"""Test documents. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from markloom.workspace import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "Éa éa ÉA \N{GRINNING FACE} no\N{NO-BREAK SPACE}break \0 nul\0",
    "x" * 70_000,
    "again " * 3_000,
    "tabs\tand\nline\r\nends \x1c \x85 too",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "score",
    "size",
    "count",
    "row",
    "key",
    "digest",
    "part",
    "rank",
    "window",
    "held_out",
    "a.b",
]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def generate_prose(
    rng: random.Random,
    n_words: int,
    syllables: str = "ba ce di fo gu ha ke li mo nu pa re si to vu",
) -> str:
    """Generate sentences in a synthetic language where short words are frequent and long ones are rare."""
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of IDs and texts in a few partitions, with extra columns that must not affect any operator."""
    return with_conflicting_columns(
        literal_table(spark, rows, "doc_id bigint, text string").coalesce(3)
    )
