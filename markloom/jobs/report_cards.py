"""Write every student's report card: each mark and the final score, with the section's mean and the student's ranks.

Spark estimates a stored table's size from its compressed files, even after unpivoting to one row per item, and would
broadcast far more than fits in driver memory. Joins between tables that grow with the cohort therefore use merge hints.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    element_at,
    expr,
    first,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    rank,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from markloom.course import STANDARD_COURSE, Course
from markloom.operators.columns import to_long
from markloom.operators.ranking import running_totals, sum_of
from markloom.operators.skew import (
    MAX_BROADCAST_KEYS,
    crowded_keys,
    lookup_join,
    repartition_for_parallelism,
)
from markloom.workspace import save_table, stage_table, temporary_tables

CARDS_TABLE = "report_cards"
# Sections above this size are ranked from value counts, so they do not have to fit in a single task.
MAX_SECTION_STUDENTS = 2_000
_STUDENT_COLUMNS = (
    "sid",
    "first_name",
    "last_name",
    "email",
    "section_id",
    "final_grade",
)
_ITEM_COLUMNS = ("item_no", "item_value")
# Each large section is aggregated as its own skew group; all other students share one group.
_SKEW_GROUP_KEYS = ("is_large", "large_section_id")
_VALUE_COUNT_KEYS = (*_SKEW_GROUP_KEYS, *_ITEM_COLUMNS)
_RANKING_COLUMNS = ("section_mean", "section_rank", "cohort_rank", "cohort_size")


def write_report_cards(
    results: DataFrame, output_folder: str, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Overwrite the report cards table with one record per student in the result sheet, each with an ``items`` array.

    Returns the saved table. Ties share a rank; null values get a null rank and are excluded from comparisons.
    """
    columns = {item.name: item.points_column for item in course.assessments} | {
        "final_score": "final_score"
    }
    item_names = list(columns)
    value_columns = list(columns.values())
    with temporary_tables():
        students = _with_skew_groups(
            stage_table(results.select(*_STUDENT_COLUMNS, *value_columns), "students")
        )
        ranked = _rank_small_sections(
            _partition_items_by_batch(students, value_columns)
        )
        return save_table(
            _build_cards(ranked, item_names), f"{output_folder}/{CARDS_TABLE}"
        )


def explode_card_items(cards: DataFrame) -> DataFrame:
    """Explode stored report cards into one row per student and item."""
    items = cards.select("sid", "section_id", inline("items"))
    return items.select(
        "sid", "item_name", "section_id", "item_value", *_RANKING_COLUMNS
    )


def _with_skew_groups(students: DataFrame) -> DataFrame:
    large_sections = crowded_keys(students, ["section_id"], MAX_SECTION_STUDENTS)
    if large_sections is None:
        flagged = students.withColumn("is_large", lit(False))
    else:
        flagged = lookup_join(
            students,
            large_sections.withColumn("is_large", lit(True)),
            ["section_id"],
            "left",
        )
    return flagged.fillna({"is_large": False}).withColumn(
        "large_section_id", expr("if(is_large, section_id, NULL)")
    )


def _unpivot_items(students: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    entries = [
        (lit(item_no), col(column).cast("double"))
        for item_no, column in enumerate(value_columns, 1)
    ]
    return to_long(
        students, students.drop(*value_columns).columns, _ITEM_COLUMNS, entries
    )


def _partition_items_by_batch(
    students: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Return items with their rankings, partitioned by ``batch``: a small section, or one student of a large section.

    Student rows are shuffled before being unpivoted. The `_compute_rankings` results for rare values, such as most
    final scores, are joined before the shuffle. A value is common if it accounts for more than 1 / `MAX_BROADCAST_KEYS`
    of all items, which keeps the broadcast of common values below that many keys regardless of cohort size.
    """
    items = _unpivot_items(students, value_columns)
    rankings = stage_table(_compute_rankings(items), "standings")
    is_common = (
        col("holders") > students.count() * len(value_columns) // MAX_BROADCAST_KEYS
    )
    common_rankings = broadcast(
        rankings.filter(is_common).select(
            *_VALUE_COUNT_KEYS, struct(*_RANKING_COLUMNS).alias("common")
        )
    )

    rare_items = lookup_join(
        lookup_join(items, common_rankings, _VALUE_COUNT_KEYS, "left_anti"),
        rankings.hint("merge"),
        _VALUE_COUNT_KEYS,
    )
    rankings_by_item = map_from_entries(
        collect_list(struct("item_no", struct(*_RANKING_COLUMNS)))
    )
    with_rare_rankings = students.join(
        rare_items.groupBy("sid").agg(rankings_by_item.alias("rare")).hint("merge"),
        "sid",
        "left",
    )

    batches = repartition_for_parallelism(
        with_rare_rankings.withColumn(
            "batch", expr("if(is_large, xxhash64(sid), section_id)")
        ),
        ["batch"],
    )
    ranking = coalesce("common", try_element_at("rare", "item_no"))
    ranked_items = lookup_join(
        _unpivot_items(batches, value_columns),
        common_rankings,
        _VALUE_COUNT_KEYS,
        "left",
    ).withColumn("standing", ranking)
    # Attach names and email to the first item only, to keep rows narrow during the sort.
    student_info = when(col("item_no") == 1, struct(*_STUDENT_COLUMNS)).alias("holder")
    return ranked_items.select(
        "batch",
        "section_id",
        "is_large",
        "sid",
        student_info,
        *_ITEM_COLUMNS,
        "standing.*",
    )


def _compute_rankings(items: DataFrame) -> DataFrame:
    """Compute the row count (``holders``), cohort ranking and large-section ranking per skew group, item and value.

    Items are pre-aggregated into value counts, so a mark shared by many students is ranked only once.
    """
    count_exprs = count("*").alias("holders"), count("item_value").alias("n")
    group_counts = stage_table(
        items.groupBy(*_VALUE_COUNT_KEYS).agg(*count_exprs), "tallies"
    )
    cohort_counts = group_counts.groupBy(*_ITEM_COLUMNS).agg(F.sum("n").alias("n"))
    large_section_rankings = _rank_value_counts(
        group_counts.filter("is_large"), ["large_section_id", "item_no"]
    ).selectExpr(
        *group_counts.columns,
        "try_divide(sum_overall, n_overall) AS section_mean",
        "rank AS section_rank",
    )
    group_rankings = large_section_rankings.unionByName(
        group_counts.filter("NOT is_large"), allowMissingColumns=True
    )
    cohort_rankings = _rank_value_counts(cohort_counts, ["item_no"]).selectExpr(
        *_ITEM_COLUMNS, "rank AS cohort_rank", "n_overall AS cohort_size"
    )
    return lookup_join(
        group_rankings.drop("n"), cohort_rankings.hint("merge"), _ITEM_COLUMNS
    )


def _rank_value_counts(value_counts: DataFrame, group: Sequence[str]) -> DataFrame:
    measures = {"n": sum_of(col("n")), "sum": sum_of(col("n") * col("item_value"))}
    totals = running_totals(
        value_counts, group, [desc_nulls_last("item_value")], measures
    )
    return totals.withColumn(
        "rank", when(isnotnull("item_value"), zeroifnull("n_before") + 1)
    )


def _rank_small_sections(items: DataFrame) -> DataFrame:
    """Compute the mean and rank for small sections. Each is contained in one batch, so no shuffle is needed."""
    section_window = Window.partitionBy("batch", "section_id", "item_no").orderBy(
        desc_nulls_last("item_value")
    )
    unbounded_window = section_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    section_stats = {
        "section_mean": avg("item_value").over(unbounded_window),
        "section_rank": when(isnotnull("item_value"), rank().over(section_window)),
    }
    return items.withColumns(
        {
            name: when(col("is_large"), col(name)).otherwise(stat)
            for name, stat in section_stats.items()
        }
    )


def _build_cards(items: DataFrame, names: list[str]) -> DataFrame:
    """Collect each student's items into one record. They are already in one batch, so no shuffle is needed."""
    item_name = element_at(lit(names), col("item_no")).alias("item_name")
    item = struct(
        col("item_no").cast("bigint").alias("item_no"),
        item_name,
        "item_value",
        *_RANKING_COLUMNS,
    )
    student_info = first("holder", ignorenulls=True).alias("holder")
    cards = items.groupBy("batch", "sid").agg(
        student_info, sort_array(collect_list(item)).alias("items")
    )
    return cards.select("holder.*", "items")
