"""Transform registration forms into roster entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    lower,
    trim,
    upper,
    when,
)

from markloom.functions import people
from markloom.functions.keys import empty_to_null, roster_key, upper_without_whitespace
from markloom.operators.skew import lookup_join


def with_roster_columns(registrations: DataFrame) -> DataFrame:
    """Add ``full_name``, ``netid``, ``email_address`` and an ``accepted`` flag to each registration.

    A missing login or email is derived from the name. If the first or last name is missing, all three columns
    are null. A registration is accepted if it has both names and a valid student number.
    """
    first, middle, last, modifier, netid, email = map(
        empty_to_null,
        ("first_name", "middle_name", "last_name", "modifier", "netid", "email"),
    )
    has_full_name = isnotnull(first) & isnotnull(last)
    login = coalesce(
        netid, people.default_login(first, middle, last, col("registration_id"))
    )
    return registrations.withColumns(
        {
            "full_name": when(
                has_full_name, people.full_name(first, middle, last, modifier)
            ),
            "netid": when(has_full_name, upper(login)),
            "email_address": when(
                has_full_name, upper(coalesce(email, people.default_email(first, last)))
            ),
            "accepted": has_full_name & people.is_student_number(col("student_number")),
        }
    )


def roster_with_registrations(roster: DataFrame, registrations: DataFrame) -> DataFrame:
    """Union the roster and registrations; ``already_enrolled`` flags registrations whose login is on the roster."""
    enrolled = _select_enrolment_columns(roster, "roster", "email_address")
    logins = (
        enrolled.select("netid")
        .dropna()
        .distinct()
        .withColumn("already_enrolled", lit(True))
    )
    registered = lookup_join(
        _select_enrolment_columns(registrations, "registration", "email"),
        logins,
        ["netid"],
        "left",
    )
    return enrolled.unionByName(registered, allowMissingColumns=True).fillna(False)


def _select_enrolment_columns(
    df: DataFrame, origin: str, email_column: str
) -> DataFrame:
    return df.select(
        lit(origin).alias("origin"),
        "student_number",
        roster_key("netid").alias("netid"),
        roster_key(email_column).alias("email"),
        "section_id",
    )


def mailing_list_rules() -> list[tuple[str, Column]]:
    """Return ordered column transformations that normalize a roster and add a ``NAME <email>`` label."""
    return [
        ("netid", upper_without_whitespace("netid")),
        ("email", upper_without_whitespace("email_address")),
        ("full_name", upper(trim("full_name"))),
        ("email", lower("email")),
        ("mail_label", concat("full_name", lit(" <"), "email", lit(">"))),
    ]
