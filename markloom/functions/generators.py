"""Generator expressions that prevent Spark from re-evaluating expensive expressions.

Predicate pushdown inlines an expression into every filter pushed past it. That is cheap for arithmetic, but
would split each CSV line several times.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, explode, posexplode


def pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a single-row generator to block pushdown of predicates on it."""
    return explode(array(value))


def posexplode_unfiltered(array_column: str) -> Column:
    """Apply ``posexplode`` without the non-empty filter that Spark infers for a plain column reference."""
    return posexplode(coalesce(array_column, array()))
