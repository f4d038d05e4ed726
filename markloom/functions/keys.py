"""Normalise logins and emails for use as join keys."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, upper


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def remove_whitespace(text: Column | str) -> Column:
    """Remove ASCII whitespace anywhere in the string. Other whitespace, such as a no-break space, is preserved."""
    return regexp_replace(text, r"\s+", "")


def upper_without_whitespace(text: Column | str) -> Column:
    # upper() must not be the outer call: Spark simplifies lower(upper(x)) to lower(x), leaving ``ß`` unchanged.
    return remove_whitespace(upper(text))


def roster_key(text: Column | str) -> Column:
    """Normalise a key to the roster format: no whitespace, upper case, null if the result is empty."""
    return empty_to_null(upper_without_whitespace(text))


def match_key(text: Column | str) -> Column:
    """Normalise a roster key to a lower-case join key. Upper-casing first makes ``ß`` match ``ss``."""
    return lower(roster_key(text))


def normalise_join_key(text: Column | str) -> Column:
    """Normalise a score sheet or quiz join key: lower case, untrimmed, null if empty."""
    return lower(empty_to_null(text))
