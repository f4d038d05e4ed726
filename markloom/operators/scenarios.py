"""Scenario evaluation against each row of a settings table, such as a set of proposed grading policies."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, from_json, inline, lit, pmod, sequence
from pyspark.sql.types import ArrayType

from markloom.operators.skew import repartition_for_parallelism, get_parallelism

# Maximum number of settings rows to inline in the query plan as a literal.
MAX_INLINE_SETTINGS = 1_000


def cross_join_settings(
    rows: DataFrame, settings: DataFrame, shard_key: str
) -> DataFrame:
    """Cross join ``rows`` with a settings table of string and numeric columns.

    A small settings table is inlined as a literal to avoid a shuffle. Otherwise ``rows`` are hashed into
    shards by ``shard_key`` and the settings are replicated to every shard.
    """
    settings_rows = settings.limit(MAX_INLINE_SETTINGS + 1).collect()
    if len(settings_rows) <= MAX_INLINE_SETTINGS:
        literal = from_json(
            lit(json.dumps([row.asDict() for row in settings_rows])),
            ArrayType(settings.schema),
        )
        return rows.select("*", inline(literal))

    n_shards = 4 * get_parallelism(rows.sparkSession)
    sharded_df = rows.withColumn("_shard", pmod(F.hash(shard_key), lit(n_shards)))
    replicated_df = settings.withColumn(
        "_shard", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    return (
        repartition_for_parallelism(sharded_df, ["_shard"])
        .join(replicated_df.hint("merge"), "_shard")
        .drop("_shard")
    )
