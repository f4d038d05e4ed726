"""Data quality checks on the join keys: logins, emails and names."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    lower,
    when,
)

from markloom.course import STANDARD_COURSE, Course
from markloom.functions.keys import match_key, remove_whitespace
from markloom.functions.scoring import sum_columns
from markloom.operators.columns import to_long, filter_non_empty
from markloom.operators.components import connected_components
from markloom.operators.consensus import count_variants
from markloom.operators.skew import lookup_join, filter_by_keys, salted_join
from markloom.operators.typos import one_edit_pairs
from markloom.plans.grading import grade_matches
from markloom.plans.matching import (
    AMBIGUOUS,
    select_roster_keys,
    select_sheet_marks,
    prepare_strict_sources,
)
from markloom.plans.quizzes import (
    NAME_COLUMNS,
    TAKER_KEY_COLUMNS,
    filter_course_quiz_rows,
    quiz_attempts,
)
from markloom.sources.cohort import Cohort
from markloom.workspace import checkpoint, stage_table

_union_all_columns = partial(DataFrame.unionByName, allowMissingColumns=True)


def find_duplicate_keys(cohort: Cohort, course: Course = STANDARD_COURSE) -> DataFrame:
    """Return duplicate keys, and missing keys as ``""``. ``n_variants`` is 1 if the rows are exact duplicates."""
    quiz_key_name = concat(lit("quiz_"), "quiz_no", lit("_email"))
    checks = [
        (cohort.roster, lit("roster_netid"), match_key("netid")),
        (cohort.roster, lit("roster_email"), match_key("email_address")),
        (cohort.sheet, lit("sheet_sid"), lower("sid")),
        (
            filter_course_quiz_rows(cohort.quizzes, course),
            quiz_key_name,
            lower("email"),
        ),
    ]
    key_counts = [
        count_variants(
            df, [name.alias("key_name"), coalesce(value, lit("")).alias("key_value")]
        )
        for df, name, value in checks
    ]
    return reduce(DataFrame.unionByName, key_counts).filter(
        "n_rows > 1 OR key_value = ''"
    )


def ungraded_students(cohort: Cohort, course: Course = STANDARD_COURSE) -> DataFrame:
    """Return roster logins with no letter grade, each with the first grading step that excluded it."""
    roster_keys = (
        select_roster_keys(cohort.roster)
        .dropna(subset="sid")
        .groupBy("sid", "email")
        .count()
    )
    quiz_rows = filter_non_empty(
        filter_course_quiz_rows(cohort.quizzes, course), ["email"]
    )
    quiz_emails = quiz_rows.select(
        lower("email").alias("email"), lit(True).alias("in_quizzes")
    ).distinct()
    matched = grade_matches(prepare_strict_sources(cohort, course), course)
    step_results = [
        lookup_join(roster_keys, quiz_emails, ["email"], "left").drop("email"),
        cohort.sheet.select(lower("sid").alias("sid"), lit(True).alias("in_sheet")),
        matched.select("sid", AMBIGUOUS, "final_score"),
    ]
    reason = (
        when(count("in_sheet") == 0, "no_sheet_row")
        .when(count("in_quizzes") == 0, "no_quiz_email")
        .when(count(AMBIGUOUS) == 0, "name_mismatch")
        .when(bool_or(AMBIGUOUS), "ambiguous")
        .when(count("final_score") == 0, "no_exam_maximum")
    )
    return (
        reduce(_union_all_columns, step_results)
        .groupBy(col("sid").alias("netid"))
        .agg(reason.alias("reason"), F.sum("count").alias("n_roster_rows"))
        .dropna()
    )


def find_orphan_keys(cohort: Cohort) -> DataFrame:
    """Return sheet sids and quiz emails not in the roster, flagging those that match once whitespace is removed."""
    key_columns = ["source_name", "key_value"]
    roster_keys = to_long(
        select_roster_keys(cohort.roster),
        [],
        key_columns,
        [(lit("sheet"), "sid"), (lit("quiz"), "email")],
    )
    key_counts = (
        filter_non_empty(cohort.sheet, ["sid"])
        .select(lit("sheet"), lower("sid"))
        .union(
            filter_non_empty(cohort.quizzes, ["email"]).select(
                lit("quiz"), lower("email")
            )
        )
        .toDF(*key_columns)
        .groupBy(*key_columns)
        .agg(count("*").alias("n_rows"))
        .withColumn("cleaned", remove_whitespace("key_value"))
    )
    # Roster keys have no whitespace, so one join on the cleaned key finds both exact and fixable matches.
    roster_lookup = (
        roster_keys.dropna()
        .distinct()
        .toDF("source_name", "cleaned")
        .withColumn("found", lit(True))
    )
    return (
        lookup_join(key_counts, roster_lookup, ["source_name", "cleaned"], "left")
        .filter("found IS NULL OR cleaned <> key_value")
        .select(*key_columns, "n_rows", isnotnull("found").alias("fixable_by_cleaning"))
    )


def name_mismatches(cohort: Cohort, course: Course = STANDARD_COURSE) -> DataFrame:
    """Return each mismatch between a student's name on the sheet and the quiz name recorded for their email."""
    sheet_names = (
        filter_non_empty(select_sheet_marks(cohort.sheet), ["sid", *NAME_COLUMNS])
        .select("sid", *NAME_COLUMNS)
        .distinct()
    )
    n_quizzes = sum_columns(
        expr(f"int(bool_or(quiz_no = {number}))") for number in course.quiz_numbers
    )
    quiz_names = (
        quiz_attempts(cohort.quizzes, course).groupBy(*TAKER_KEY_COLUMNS).agg(n_quizzes)
    )
    quiz_names = quiz_names.toDF(
        "email", "quiz_first_name", "quiz_last_name", "n_quizzes"
    )
    sheet_names = sheet_names.toDF("sid", "sheet_first_name", "sheet_last_name")

    # Drop roster keys with no sheet match first, so no join outgrows the set of pairs to compare. Emails and logins
    # may be skewed on both sides of a join; each left side is materialised because it is also scanned for hot keys.
    roster_keys = select_roster_keys(cohort.roster).select("sid", "email").distinct()
    roster_keys = stage_table(
        filter_by_keys(roster_keys, sheet_names.select("sid").distinct()), "links"
    )
    roster_quiz_names = stage_table(
        salted_join(roster_keys, quiz_names, "email"), "quiz-names"
    )
    return (
        salted_join(roster_quiz_names, sheet_names, "sid")
        .filter(
            "sheet_first_name <> quiz_first_name OR sheet_last_name <> quiz_last_name"
        )
        .select("sid", "email", *sheet_names.columns[1:], *quiz_names.columns[1:])
        .withColumn("mismatch_kind", _classify_name_mismatch())
    )


def _classify_name_mismatch() -> Column:
    first_name_matches, last_name_matches = (
        remove_whitespace(lower(f"sheet_{name}"))
        == remove_whitespace(lower(f"quiz_{name}"))
        for name in NAME_COLUMNS
    )
    return (
        when(first_name_matches & last_name_matches, "case_or_blanks")
        .when(last_name_matches, "first_name")
        .when(first_name_matches, "last_name")
        .otherwise("both_names")
    )


def find_mistyped_emails(roster: DataFrame, quizzes: DataFrame) -> DataFrame:
    """For each quiz email not in the roster, return every roster email at edit distance 1."""
    roster_emails = checkpoint(
        roster.select(match_key("email_address").alias("roster_email")).distinct()
    ).dropna()
    # Pre-aggregate by raw email so each distinct value is normalised once, not once per quiz row.
    raw_email_counts = quizzes.groupBy("email").count()
    quiz_emails = raw_email_counts.groupBy(match_key("email").alias("quiz_email")).agg(
        F.sum("count").alias("n_quiz_rows")
    )
    orphans = checkpoint(
        quiz_emails.join(
            roster_emails, col("quiz_email") == col("roster_email"), "left_anti"
        )
    ).dropna()
    candidate_pairs = checkpoint(
        one_edit_pairs(orphans.select("quiz_email"), roster_emails)
    )
    candidate_counts = candidate_pairs.groupBy("quiz_email").agg(
        count("roster_email").alias("n_candidates")
    )
    return candidate_pairs.join(orphans, "quiz_email").join(
        candidate_counts, "quiz_email"
    )


def find_identity_clusters(roster: DataFrame) -> DataFrame:
    """Cluster logins that share an email, directly or transitively, using the smallest login as the cluster id."""
    roster_keys = checkpoint(
        select_roster_keys(roster).select("sid", "email").distinct()
    ).dropna(subset="sid")
    # Linking each login to its email's smallest login gives the same components as all pairs, with O(n) edges.
    email_owners = (
        roster_keys.dropna()
        .groupBy("email")
        .agg(F.min("sid").alias("owner"), count("*").alias("n_logins"))
    )
    roster_keys = lookup_join(
        roster_keys,
        stage_table(email_owners.filter("n_logins > 1"), "shared-emails"),
        ["email"],
        "left",
    )
    components = connected_components(roster_keys.select("sid", "owner")).toDF(
        "sid", "root"
    )

    # Count each email only for its owner, so cluster totals can be summed without a distinct count.
    logins = roster_keys.groupBy("sid").agg(
        expr("count(email) FILTER (WHERE sid = coalesce(owner, sid)) AS n_owned")
    )
    members = logins.join(components, "sid", "left").withColumn(
        "cluster_netid", coalesce("root", "sid")
    )
    by_cluster = members.dropna(subset="root").groupBy("cluster_netid")
    cluster_sizes = by_cluster.agg(
        count("*").alias("n_netids"), F.sum("n_owned").alias("n_emails")
    )
    return lookup_join(members, cluster_sizes, ["cluster_netid"], "left").selectExpr(
        "sid AS netid",
        "cluster_netid",
        "coalesce(n_netids, 1) AS n_netids",
        "coalesce(n_emails, n_owned) AS n_emails",
    )
