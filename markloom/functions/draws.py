"""Deterministic pseudo-random values, hashed from a seed and a row's column values.

Unlike ``rand()``, the results are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64


def random_rank(seed: Column | int, *key_columns: Column | str) -> Column:
    """Return a 64-bit hash for sorting rows in pseudo-random order."""
    return xxhash64(lit(seed), *key_columns)


def random_integer(
    seed: int, salt: str, key_column: Column | str, low: int, high: int
) -> Column:
    """Draw a uniform integer from ``low`` to ``high`` inclusive. Different salts give independent draws."""
    return pmod(random_rank(seed, lit(salt), key_column), lit(high - low + 1)) + low
