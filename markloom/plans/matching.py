"""Join the roster, score sheet and quizzes into one row per student.

The roster maps a login to an email, the sheet maps a login to a name, and the quizzes map an email to a
name. A student is matched when all three agree. A login with multiple distinct matches is ambiguous.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnotnull, lower, struct, when

from markloom.course import STANDARD_COURSE, Course
from markloom.functions.keys import match_key, upper_without_whitespace
from markloom.operators.columns import filter_non_empty
from markloom.operators.consensus import deduplicate_by_consensus, build_variant_column
from markloom.operators.skew import (
    lookup_join,
    filter_by_keys,
    salted_join,
    materialize_lookup,
    split_by_keys,
)
from markloom.plans.quizzes import (
    NAME_COLUMNS,
    filter_course_quiz_rows,
    max_grade_aggregates,
    best_grades_by_taker,
)
from markloom.sources.cohort import Cohort
from markloom.sources.layout import mark_columns
from markloom.workspace import run_concurrently, stage_table

AMBIGUOUS = "ambiguous"
# Skew threshold: a login with more roster or sheet rows than this is treated as shared (e.g. a placeholder).
SHARED_LOGIN_ROWS = 16


@dataclass(frozen=True)
class Sources:
    """The three inputs to matching, with normalized join keys. Each may have additional columns."""

    links: DataFrame
    """Roster rows: ``sid, email``."""
    entries: DataFrame
    """Score sheet rows: ``sid`` and the name columns."""
    takers: DataFrame
    """Quiz takers: one row per ``email`` and name columns, all non-null."""
    names: Sequence[str] = NAME_COLUMNS
    """Name columns that must match between the sheet and the quizzes."""
    scope: Sequence[str] = ()
    """Columns prepended to every join key, such as a course."""

    @property
    def login(self) -> list[str]:
        return [*self.scope, "sid"]

    @property
    def mailbox(self) -> list[str]:
        return [*self.scope, "email"]

    @property
    def columns(self) -> list[str]:
        """Distinct column names across all three sources, keys first."""
        source_columns = [
            *self.links.columns,
            *self.entries.columns,
            *self.takers.columns,
        ]
        return list(dict.fromkeys([*self.login, *self.names, *source_columns]))

    def stored(self) -> "Sources":
        """Return a copy with links and entries materialized. Matching reads both twice, so this avoids reparsing."""
        tasks = [
            partial(stage_table, self.links, "links"),
            partial(stage_table, self.entries, "entries"),
        ]
        roster_df, sheet_df = run_concurrently(self.links.sparkSession, tasks)
        return replace(self, links=roster_df, entries=sheet_df)


def select_roster_keys(roster: DataFrame) -> DataFrame:
    """Select ``sid, email, section_id`` from the roster, normalizing the join keys."""
    return roster.select(
        match_key("netid").alias("sid"),
        match_key("email_address").alias("email"),
        "section_id",
    )


def select_sheet_marks(sheet: DataFrame) -> DataFrame:
    """Select the lowercased ``sid``, names, points and maximum points from the score sheet."""
    return sheet.selectExpr(
        "lower(sid) AS sid", *NAME_COLUMNS, *mark_columns(sheet.columns)
    )


def join_roster_and_sheet(roster: DataFrame, sheet: DataFrame) -> DataFrame:
    """Join the roster and the score sheet on login. Duplicate keys fan out."""
    return salted_join(select_roster_keys(roster), select_sheet_marks(sheet), "sid")


def prepare_strict_sources(cohort: Cohort, course: Course = STANDARD_COURSE) -> Sources:
    """Prepare a cohort's sources for official grading, filling numeric nulls with 0."""
    return Sources(
        links=select_roster_keys(
            filter_non_empty(cohort.roster, ["netid", "email_address"])
        ).fillna(0),
        entries=select_sheet_marks(cohort.sheet).fillna(0),
        takers=best_grades_by_taker(cohort.quizzes, course),
    )


def prepare_lenient_sources(
    cohort: Cohort, course: Course = STANDARD_COURSE
) -> Sources:
    """Like `prepare_strict_sources`, but apply the roster's normalization to all join keys and ignore names."""
    strict = prepare_strict_sources(cohort, course)
    attempts = filter_non_empty(
        filter_course_quiz_rows(cohort.quizzes, course), ["email"]
    )
    # Pre-aggregate by raw email so that each value is normalized once, not once per quiz row.
    by_raw_email = attempts.groupBy("email").agg(
        *max_grade_aggregates(course.quiz_numbers)
    )
    takers = (
        by_raw_email.groupBy(lower(upper_without_whitespace("email")))
        .max()
        .toDF(*by_raw_email.columns)
        .fillna(0)
    )
    sheet_df = strict.entries.withColumn("sid", match_key("sid")).drop(*NAME_COLUMNS)
    return Sources(strict.links, sheet_df, takers, names=())


def match_students(
    sources: Sources, compared: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per matched login, ``ambiguous`` if its matches differ in ``compared`` columns (default: all)."""
    regular_pairs, shared_pairs = pair_students(
        sources, sources.columns if compared is None else compared
    )
    # A login with a single pair has a null variant, so it skips the comparison. Use `lag` to find the first pair,
    # because filtering on a row number would make Spark add a sort before the shuffle.
    window_spec = f"PARTITION BY {', '.join(sources.login)} ORDER BY variant"
    last_variant = f"last(variant) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    flagged = regular_pairs.selectExpr(
        *sources.columns,
        f"(variant <> {last_variant}) IS TRUE AS {AMBIGUOUS}",
        f"lag(false, 1, true) OVER ({window_spec}) AS _is_first",
    )
    matched = flagged.filter("_is_first").drop("_is_first")
    if shared_pairs is None:
        return matched
    deduplicated = deduplicate_by_consensus(shared_pairs, sources.login, "variant")
    return matched.unionByName(
        deduplicated.selectExpr(*sources.columns, f"variant IS NULL AS {AMBIGUOUS}")
    )


def pair_students(
    sources: Sources, compared: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame | None]:
    """Join the three sources and return the matches for regular logins and for shared logins (None if there are none).

    Missing keys never match. Rows are counted per login first, and only duplicated logins carry their ``compared``
    columns as ``variant``. A regular login is joined directly, producing at most `SHARED_LOGIN_ROWS` squared
    pairs. A shared login's rows are deduplicated instead, and get a null variant if they conflict.
    """
    login_keys = sources.login
    taker_keys = [*sources.mailbox, *sources.names]
    value_columns = set(compared) - {*login_keys, *taker_keys}
    taker_only_keys = set(taker_keys) - set(login_keys)
    roster_df = sources.links.withColumn(
        "_link", build_variant_column(sources.links, value_columns)
    )
    sheet_df = filter_non_empty(sources.entries, ["sid", *sources.names])
    sheet_df = sheet_df.withColumn(
        "_entry", build_variant_column(sheet_df, value_columns)
    )
    # Takers are unique by key, so comparing their keys makes comparing their other columns redundant.
    taker_variant = build_variant_column(
        sources.takers,
        taker_only_keys if taker_only_keys <= set(compared) else compared,
    )
    variant = when(
        isnotnull("_link") & isnotnull("_entry"),
        struct("_link", "_entry", taker_variant),
    )

    def select_with_variant(pairs: DataFrame) -> DataFrame:
        return pairs.withColumn("variant", variant).selectExpr(
            *sources.columns, "variant"
        )

    duplicate_logins = _find_duplicate_logins(sources)
    shared_pairs = None
    if not (
        shared_logins := duplicate_logins.filter("_is_shared").select(login_keys)
    ).isEmpty():
        roster_df, shared_roster_df = split_by_keys(roster_df, shared_logins)
        shared_sources = replace(
            sources,
            links=shared_roster_df,
            entries=filter_by_keys(sheet_df, shared_logins),
        )
        shared_pairs = select_with_variant(_pair_shared_logins(shared_sources))
    sheet_df = lookup_join(sheet_df, duplicate_logins, login_keys, "left").filter(
        "_is_shared IS NOT TRUE"
    )
    sheet_df = sheet_df.withColumn(
        "_entry", expr("if(_is_shared IS NULL, NULL, _entry)")
    )
    return (
        select_with_variant(
            lookup_join(
                lookup_join(sheet_df, roster_df, login_keys), sources.takers, taker_keys
            )
        ),
        shared_pairs,
    )


def _find_duplicate_logins(sources: Sources) -> DataFrame:
    """Return logins with multiple rows in the roster or the sheet, with an ``_is_shared`` flag."""
    inputs = (sources.links, "true"), (sources.entries, "false")
    logins = reduce(
        DataFrame.union,
        (df.selectExpr(*sources.login, f"{flag} AS is_link") for df, flag in inputs),
    )
    max_count = expr("greatest(count_if(is_link), count_if(NOT is_link)) AS n_rows")
    counts = (
        logins.groupBy(sources.login)
        .agg(max_count)
        .filter(f"n_rows > least(1, {SHARED_LOGIN_ROWS}) AND sid <> ''")
    )
    return materialize_lookup(
        counts.selectExpr(
            *sources.login, f"n_rows > {SHARED_LOGIN_ROWS} AS _is_shared"
        ),
        "logins",
    )


def _pair_shared_logins(sources: Sources) -> DataFrame:
    """Join the sources for shared logins while avoiding a Cartesian product of emails and names.

    Each roster row is joined first to the sheet or the quizzes, whichever has fewer candidate names for it. Each
    intermediate table is materialized because it is read more than once and is usually tiny.
    """
    login_keys = sources.login
    email_keys = sources.mailbox
    name_keys = list(sources.names)
    roster_df = stage_table(
        deduplicate_by_consensus(sources.links, [*login_keys, "email"], "_link"),
        "shared-links",
    )
    sheet_df = stage_table(
        deduplicate_by_consensus(sources.entries, login_keys + name_keys, "_entry"),
        "shared-entries",
    )
    takers = stage_table(
        filter_by_keys(sources.takers, roster_df.select(email_keys).distinct()),
        "shared-takers",
    )

    counts = lookup_join(
        roster_df,
        takers.groupBy(email_keys).agg(count("*").alias("_in_quizzes")),
        email_keys,
    )
    counts = lookup_join(
        counts,
        sheet_df.groupBy(login_keys).agg(count("*").alias("_in_sheet")),
        login_keys,
    )
    counts = stage_table(counts, "shared-name-counts")
    sheet_first = counts.filter("_in_sheet <= _in_quizzes").select(roster_df.columns)
    quizzes_first = counts.filter("_in_sheet > _in_quizzes").select(roster_df.columns)
    return lookup_join(
        lookup_join(sheet_first, sheet_df, login_keys), takers, email_keys + name_keys
    ).unionByName(
        lookup_join(
            lookup_join(quizzes_first, takers, email_keys),
            sheet_df,
            login_keys + name_keys,
        )
    )


def drop_ambiguous(matched: DataFrame) -> DataFrame:
    return matched.filter(f"NOT {AMBIGUOUS}").drop(AMBIGUOUS)


def find_ambiguous_sids(matched: DataFrame) -> DataFrame:
    """Return the logins excluded from grading because they have conflicting rows."""
    return matched.filter(AMBIGUOUS).select("sid")


def build_combined_sheet(cohort: Cohort, course: Course = STANDARD_COURSE) -> DataFrame:
    """Build the combined sheet: one row per gradable student, with numeric nulls filled."""
    return drop_ambiguous(match_students(prepare_strict_sources(cohort, course)))
