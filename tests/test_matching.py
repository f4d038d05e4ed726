"""Tests for student matching, exclusion rules and skewed join keys."""

import random
from collections import defaultdict
from functools import reduce
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, spark_partition_id

from markloom import Cohort, GradingRun, grade, read_cohort
from markloom.audits import keys
from markloom.operators import skew
from markloom.plain_sql import load_statement
from markloom.plans import matching
from markloom.plans.grading import STAGES
from markloom.plans.quizzes import TAKER_KEY_COLUMNS, build_quiz_sheet
from markloom.workspace import literal_table, stage_table
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import quiz_row, roster_row, sheet_row


def _ambiguity_by_sid(sources):
    return dict(matching.match_students(sources).select("sid", "ambiguous").collect())


def test_whitespace_is_stripped_only_from_roster_keys_unless_lenient(cohort_of):
    cohort = cohort_of(
        roster=[
            roster_row(" A 1\t", " STRAUß@X"),
            *(roster_row(sid, f"{sid}@x") for sid in ("b2", "c3", "d4")),
        ],
        hw_exam_grades=[
            sheet_row("A1"),
            sheet_row(" b2"),
            sheet_row("c3"),
            sheet_row("d4", first="Annie"),
        ],
        quiz_grades=[
            quiz_row(email, 1, 5) for email in ("Strauss@x", "b2@x", "c3@x ", "d4@x")
        ],
    )
    assert _ambiguity_by_sid(matching.prepare_strict_sources(cohort)) == {"a1": False}
    assert _ambiguity_by_sid(matching.prepare_lenient_sources(cohort)) == dict.fromkeys(
        ["a1", "b2", "c3", "d4"], False
    )


def test_duplicate_login_is_ambiguous_only_when_matched_rows_conflict(cohort_of):
    sids = ["copy", "null_or_0", "unmatched_name", "section", "mark", "swapped_marks"]
    cohort = cohort_of(
        roster=[
            *(roster_row(sid, f"{sid}@x", None) for sid in [*sids, "copy"]),
            roster_row("null_or_0", "null_or_0@x", 0),
            roster_row("section", "section@x", 2),
        ],
        hw_exam_grades=[
            *(sheet_row(sid, homework_1=0, homework_2=7) for sid in [*sids, "copy"]),
            sheet_row("null_or_0", homework_1=None, homework_2=7),
            sheet_row("unmatched_name", first="Bo"),
            sheet_row("mark", homework_1=1, homework_2=7),
            sheet_row("swapped_marks", homework_1=7, homework_2=0),
        ],
        quiz_grades=[quiz_row(f"{sid}@x", 1, 5) for sid in sids],
    )
    assert _ambiguity_by_sid(matching.prepare_strict_sources(cohort)) == dict(
        zip(sids, [False] * 3 + [True] * 3)
    )
    assert {
        row.sid for row in grade(cohort).select("sid", "final_score").collect()
    } == set(sids[:3])


@pytest.mark.parametrize("shared_above", [1, 16])
def test_matches_are_compared_by_value_and_not_by_hash(
    cohort_of, monkeypatch, shared_above
):
    monkeypatch.setattr(matching, "SHARED_LOGIN_ROWS", shared_above)
    # The second section ID is chosen so that the two roster rows collide under a 64-bit hash.
    cohort = cohort_of(
        roster=[
            roster_row("a", "a@x", 1),
            roster_row("a", "b@x", -5830834146916218047),
        ],
        hw_exam_grades=[sheet_row("a")],
        quiz_grades=[quiz_row("a@x", 1, 5), quiz_row("b@x", 1, 5)],
    )
    assert _ambiguity_by_sid(matching.prepare_strict_sources(cohort)) == {"a": True}


def test_keeps_best_quiz_attempt_and_defaults_missing_to_zero(cohort_of):
    attempts = [
        ("a@x", 1, 4),
        ("A@X", 1, 9),
        ("a@x", 2, None),
        ("a@x", 3, -2),
        ("a@x", 6, 10),
    ]
    cohort = cohort_of(
        roster=[roster_row("a", "a@x")],
        hw_exam_grades=[sheet_row("a")],
        quiz_grades=[quiz_row(*a) for a in attempts],
    )
    for sources in (
        matching.prepare_strict_sources(cohort),
        matching.prepare_lenient_sources(cohort),
    ):
        matched_df = matching.match_students(sources)
        assert matched_df.select(matched_df.colRegex("`quiz_._grades`")).collect() == [
            (9, 0, -2, 0, 0)
        ]


@pytest.mark.parametrize("shared_above", [0, 1, 10_000])
def test_matches_are_independent_of_login_skew_threshold(
    spark, awkward_tables, as_on_a_cluster, monkeypatch, shared_above
):
    monkeypatch.setattr(matching, "SHARED_LOGIN_ROWS", shared_above)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 100)
    combined_df = matching.build_combined_sheet(read_cohort(spark, awkward_tables))
    assert_matches_sql(
        combined_df, awkward_tables, load_statement("combined_student_sheet")
    )


def _brute_force_matches(roster, sheet, quizzes):
    """Return the distinct matches for each login by checking the Cartesian product of the inputs."""
    matches = defaultdict(set)
    for (
        (sid, email, section),
        (sheet_sid, name, mark),
        (*quiz_key, quiz_grade),
    ) in product(roster, sheet, quizzes):
        if sid is not None and sid == sheet_sid and [email, name] == quiz_key:
            matches[sid].add((name, email, section, mark, quiz_grade))
    return matches


@pytest.mark.parametrize("shared_above", [1, 16])
def test_matching_equals_brute_force_on_random_cohorts(
    spark, as_on_a_cluster, monkeypatch, shared_above
):
    monkeypatch.setattr(matching, "SHARED_LOGIN_ROWS", shared_above)
    rng = random.Random(5)
    inputs = ([], [], [])
    expected = []
    for cohort_id in range(2_000):
        roster = rng.choices(
            list(product(["s", "t", None], ["e", "f", None], [1, None])),
            k=rng.randrange(7),
        )
        sheet = rng.choices(
            list(product(["s", "t", None], ["m", "n", None], [1, None])),
            k=rng.randrange(7),
        )
        quizzes = [
            (*key, rng.randrange(2))
            for key in rng.sample(list(product("ef", "mn")), rng.randrange(5))
        ]
        for input_rows, rows in zip(inputs, (roster, sheet, quizzes)):
            input_rows.extend((cohort_id, *row) for row in rows)
        for sid, matches in _brute_force_matches(roster, sheet, quizzes).items():
            expected.append(
                (cohort_id, sid, *matches.pop())
                if len(matches) == 1
                else (cohort_id, sid)
            )

    schemas = [
        "sid string, email string, section int",
        "sid string, name string, mark int",
        "email string, name string, quiz int",
    ]
    tables = [
        literal_table(spark, rows, f"cohort int, {schema}")
        for rows, schema in zip(inputs, schemas)
    ]
    matched_df = matching.match_students(
        matching.Sources(*tables, names=["name"], scope=["cohort"])
    )
    assert_same_rows(
        [row[:2] if row.ambiguous else row[:-1] for row in matched_df.collect()],
        expected,
    )


def test_quiz_sheet_matches_chained_full_outer_joins(spark, awkward_tables):
    attempts_df = (
        read_cohort(spark, awkward_tables)
        .quizzes.replace("", None)
        .withColumn("email", lower("email"))
    )
    best_df = attempts_df.groupBy(*TAKER_KEY_COLUMNS, "file_name").agg(
        F.max("grade").alias("grade")
    )
    quiz_dfs = [
        best_df.filter(f"file_name = 'quiz_{n}_grades.csv'").selectExpr(
            *TAKER_KEY_COLUMNS, f"grade AS quiz_{n}_grades"
        )
        for n in (1, 2, 3)
    ]
    joined_df = reduce(
        lambda acc, df: acc.join(df, list(TAKER_KEY_COLUMNS), "full"), quiz_dfs
    )
    assert_same_rows(build_quiz_sheet(quiz_dfs).collect(), joined_df.collect())


def test_hot_login_and_email_do_not_cause_join_explosion(spark, as_on_a_cluster):
    """Joining these rows on login alone or email alone would produce 1.6 billion pairs."""
    students_df = spark.range(120_000).selectExpr(
        "if(id % 3 = 0, 'shared', concat('s', id)) AS sid",
        "if(id % 3 = 1, 'guest@x', concat(id, '@x')) AS email",
        "concat('Name', id) AS first_name",
        "'Doe' AS last_name",
    )
    cohort = Cohort(
        students_df.selectExpr(
            "sid AS netid", "email AS email_address", "1L AS section_id"
        ),
        students_df.drop("email").withColumns(
            {"exam_1": lit(1), "exam_1_max_points": lit(2)}
        ),
        students_df.drop("sid").withColumns(
            {"file_name": lit("quiz_1_grades.csv"), "grade": lit(5)}
        ),
    )
    counts_df = (
        matching.match_students(matching.prepare_strict_sources(cohort))
        .groupBy("ambiguous")
        .count()
    )
    assert dict(counts_df.collect()) == {False: 80_000, True: 1}


@pytest.mark.parametrize(("hot_key", "hot_join"), [("email", 0), ("sid", 1)])
def test_name_mismatches_spreads_two_sided_skew_across_partitions(
    spark, monkeypatch, hot_key, hot_join
):
    monkeypatch.setattr(skew, "MAX_UNSALTED_ROWS", 50)
    joins = []
    monkeypatch.setattr(
        keys,
        "salted_join",
        lambda *args: joins.append(skew.salted_join(*args)) or joins[-1],
    )
    sid_expr = "'shared'" if hot_key == "sid" else "concat('s', id)"
    students_df = spark.range(200).selectExpr(
        f"{sid_expr} AS sid",
        "'guest@x' AS email",
        "concat('Name', id) AS first_name",
        "'Doe' AS last_name",
    )
    students_df = stage_table(students_df, "people")
    cohort = Cohort(
        students_df.selectExpr(
            "sid AS netid", "email AS email_address", "1L AS section_id"
        ),
        students_df.drop("email"),
        students_df.drop("sid").withColumns(
            {"file_name": lit("quiz_1_grades.csv"), "grade": lit(5)}
        ),
    )
    assert keys.name_mismatches(cohort).count() == 200 * 199
    for pairs_df in joins[hot_join:]:
        partition_sizes = [
            row["count"]
            for row in pairs_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert (
            sum(partition_sizes) == 200 * 200
            and max(partition_sizes) < sum(partition_sizes) / 2
        )


def test_traced_stage_sizes_match_stage_row_counts(spark, awkward_tables):
    run = GradingRun(read_cohort(spark, awkward_tables), trace=True)
    assert tuple(run.stages) == STAGES
    row_counts = dict(run.stage_sizes().select("stage_name", "n_rows").collect())
    assert {name: df.count() for name, df in run.stages.items()} == row_counts


def test_stages_are_unavailable_without_tracing(spark, empty_tables):
    run = GradingRun(read_cohort(spark, empty_tables))
    assert run.stages == {}
    with pytest.raises(ValueError, match="trace=True"):
        run.stage_sizes()
