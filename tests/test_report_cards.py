"""Tests that report cards match across ranking strategies and that no step holds a full cohort in memory."""

import re

import pytest

from markloom import STANDARD_COURSE
from markloom.jobs import report_cards
from markloom.jobs.report_cards import explode_card_items, write_report_cards
from markloom.operators import ranking
from markloom.plain_sql import load_statement
from markloom.workspace import literal_table, save_table
from tests.comparison import assert_matches_sql, assert_same_rows, get_physical_plan

STUDENT_COLUMNS = [
    "sid",
    "first_name",
    "last_name",
    "email",
    "section_id",
    "final_grade",
]
ITEM_NAMES = [*(item.name for item in STANDARD_COURSE.assessments), "final_score"]


def test_students_are_not_broadcast_even_below_threshold(
    awkward_results, settings, monkeypatch, tmp_path
):
    plans = []

    def capture_plan_and_save(df, path):
        plans.append(get_physical_plan(df, "formatted"))
        return save_table(df, path)

    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    monkeypatch.setattr(report_cards, "save_table", capture_plan_and_save)
    write_report_cards(awkward_results, str(tmp_path))
    (plan,) = plans
    broadcast_inputs = re.findall(r"\) BroadcastExchange\nInput .*", plan)
    assert broadcast_inputs and not any(
        "sid#" in columns for columns in broadcast_inputs
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert sum("batch#" in columns for columns in shuffle_inputs) == 1


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("section_students", "broadcast_keys"), [(0, 1), (1_000, 200)])
def test_cards_are_independent_of_section_size_and_broadcast_thresholds(
    awkward_tables,
    awkward_results,
    monkeypatch,
    tmp_path,
    section_students,
    broadcast_keys,
):
    monkeypatch.setattr(report_cards, "MAX_SECTION_STUDENTS", section_students)
    monkeypatch.setattr(report_cards, "MAX_BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 10)
    cards_df = write_report_cards(awkward_results, str(tmp_path))
    assert_matches_sql(
        explode_card_items(cards_df),
        awkward_tables,
        load_statement("report_card_items"),
    )
    assert_same_rows(
        cards_df.drop("items").collect(),
        awkward_results.select(STUDENT_COLUMNS).collect(),
    )
    assert all(
        names == ITEM_NAMES for (names,) in cards_df.select("items.item_name").collect()
    )


@pytest.mark.parametrize(("large", "small"), [(None, 0), (0, None)])
def test_large_and_small_sections_are_ranked_separately(
    spark, monkeypatch, tmp_path, large, small
):
    monkeypatch.setattr(report_cards, "MAX_SECTION_STUDENTS", 3)
    monkeypatch.setattr(report_cards, "MAX_BROADCAST_KEYS", 100)
    # Synthetic students: login, section, final score, section mean, section rank, cohort rank, cohort size.
    expected = [
        ("a", large, 1.0, 0.5, 1, 1, 5),
        ("b", large, 0.25, 0.5, 2, 3, 5),
        ("c", large, 0.25, 0.5, 2, 3, 5),
        ("d", large, None, 0.5, None, None, 5),
        ("e", small, 0.5, 0.375, 1, 2, 5),
        ("f", small, 0.25, 0.375, 2, 3, 5),
        ("g", 7, None, None, None, None, 5),
    ]
    df = literal_table(
        spark,
        [row[:3] for row in expected],
        "sid string, section_id bigint, final_score double",
    )
    string_exprs = [
        f"'' AS {name}" for name in STUDENT_COLUMNS if name not in df.columns
    ]
    mark_exprs = [f"0 AS {item.points_column}" for item in STANDARD_COURSE.assessments]
    items_df = explode_card_items(
        write_report_cards(
            df.selectExpr("*", *string_exprs, *mark_exprs), str(tmp_path)
        )
    )
    assert_same_rows(
        items_df.filter("item_name = 'final_score'").drop("item_name").collect(),
        expected,
    )
