"""The registrar's formats for names, logins, emails and student numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    isnotnull,
    lit,
    lower,
    lpad,
    pmod,
    substring,
)

EMAIL_DOMAIN = "campus.example"
# Student numbers have exactly seven digits.
STUDENT_NUMBER_RANGE = (1_000_000, 9_999_999)
LOGIN_DIGITS = 5
NO_MIDDLE_INITIAL = "x"


def full_name(first: Column, middle: Column, last: Column, suffix: Column) -> Column:
    """Format a name as ``Last Suffix, First Middle``, omitting a null suffix or middle name."""
    return concat(
        concat_ws(" ", last, suffix), lit(", "), concat_ws(" ", first, middle)
    )


def default_login(
    first: Column, middle: Column, last: Column, serial: Column
) -> Column:
    """Build a login from three initials and the last five digits of ``serial``, so nearby serials never collide."""
    names = (first, coalesce(middle, lit(NO_MIDDLE_INITIAL)), last)
    digits = lpad(pmod(serial, lit(10**LOGIN_DIGITS)).cast("string"), LOGIN_DIGITS, "0")
    return concat(*(substring(name, 1, 1) for name in names), digits)


def default_email(first: Column, last: Column) -> Column:
    return concat(lower(first), lit("."), lower(last), lit(f"@{EMAIL_DOMAIN}"))


def is_student_number(number: Column) -> Column:
    """Check whether the number has seven digits. Null input returns false rather than null."""
    return isnotnull(number) & number.between(*STUDENT_NUMBER_RANGE)
