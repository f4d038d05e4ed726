"""Mixes sources into one training order whose proportions change over time. Uses only DataFrame functions.

Training progress runs from 0 to 1, and each source's weight is a piecewise linear function of it. The integral of the
weight determines how many words the source contributes. The cumulative integral gives the words consumed at any
progress, and each document is scheduled where that count reaches the document's midpoint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    broadcast,
    col,
    collect_set,
    count,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    xxhash64,
    zeroifnull,
    zip_with,
)

from markloom.llm.corpus import broadcast_if_small
from markloom.operators.columns import quoted
from markloom.operators.ranking import running_totals, sum_of
from markloom.operators.skew import lookup_join, get_parallelism
from markloom.workspace import stage_compact

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Each source is split into this many slices per task, so that a large source's running total uses all tasks.
SLICES_PER_TASK = 2

Curve = Sequence[tuple[float, float]]


def build_round_robin_schedule(docs: DataFrame, curves: Sequence[Curve]) -> DataFrame:
    """Assign curves of (progress, weight) points to the sources round-robin, in code point order with null last."""
    order = [col("source").asc_nulls_last()]
    sources = stage_compact(
        docs.select(col("source").cast("string"), lit(0).alias("all")).distinct(),
        "sources",
    )
    ranked = running_totals(sources, ["all"], order, {"sources": sum_of(lit(1))})
    points = array(*(array(*(_point(*point) for point in curve)) for curve in curves))
    return ranked.select(
        "source",
        inline(get(points, (zeroifnull("sources_before") % len(curves)).cast("int"))),
    )


class Curriculum:
    """A training mix of ``docs``, defined by a ``schedule`` of ``source``, ``progress`` and ``weight`` points.

    Weights are linearly interpolated between points and constant before the first and after the last. If points share
    a progress value, the highest weight is used. Points with a null, a negative weight or a progress outside 0 to 1
    are ignored. A source without points has weight 0. Null is treated as a regular source.

    The word budget is ``share`` times the total word count. Each source is capped at ``max_epochs`` times its own word
    count, and any shortfall is redistributed to the other sources by weight. A source is read in a seeded random
    order, repeating if necessary, until it reaches its target, so at most one read per source is truncated.

    Null texts and texts without words have size 0 and are never selected. Rows are deduplicated on id, source and
    size, even if the id is null. Other columns are ignored. The result is deterministic regardless of partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        schedule: DataFrame,
        share: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ) -> None:
        if share < 0 or max_epochs < 1:
            raise ValueError(
                "The share must not be negative, and max_epochs must be at least 1."
            )
        self._docs = docs
        sizes = stage_compact(
            docs.select(*_document_key()).distinct(), "document-sizes"
        )
        self._sources = broadcast_if_small(
            _compute_source_targets(
                _compute_source_weights(sizes, schedule), share, max_epochs
            )
        )
        self._queue = stage_compact(
            _queue(sizes, self._sources.drop("pieces", "weight"), seed), "source-queues"
        )

    def readings(self) -> DataFrame:
        """Return one row per read of a document: its training ``step`` (1-based), ``progress``, ``epoch`` (0-based),
        the number of words ``taken``, and ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``.
        """
        quota = F.round("target").cast("bigint")
        in_quota = self._queue.withColumn("quota", quota).filter(
            "size > 0 AND words_before < quota"
        )
        epochs = in_quota.withColumn(
            "epoch",
            explode(expr("sequence(0, (quota - words_before - 1) DIV source_size)")),
        )
        consumed = col("epoch") * col("source_size") + col("words_before")
        taken = least(col("size"), col("quota") - consumed)
        with_demand = epochs.withColumns(
            {"taken": taken, "demand": (consumed + taken / 2) / col("quota")}
        )

        with_curves = lookup_join(
            with_demand, self._sources.select("source", "weight", "pieces"), ["source"]
        )
        progress = _invert_integral(col("pieces"), col("demand") * col("weight")).alias(
            "progress"
        )
        scheduled = with_curves.select(
            progress,
            "epoch",
            "taken",
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
        )
        return _assign_steps(
            scheduled.orderBy("progress", "source", "epoch", "doc_id", "size")
        )

    def usage(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``size``, ``source_size``, ``target``, total words ``taken``,
        ``source``, and the ``first_step`` and ``last_step`` at which it is read (null if it is never read).
        """
        rows = self._queue.unionByName(self.readings(), allowMissingColumns=True)
        step_aggs = F.min("step").alias("first_step"), F.max("step").alias("last_step")
        doc_cols = ["doc_id", "size", "source_size", "target"]
        totals = rows.groupBy(*doc_cols, "source").agg(
            zeroifnull(F.sum("taken")).alias("taken"), *step_aggs
        )
        return totals.select(*doc_cols, "taken", "source", "first_step", "last_step")

    def training_stream(self) -> DataFrame:
        """Join `readings` to their documents, ordered by step. On a name collision, the `readings` column is kept."""
        readings = self.readings()
        passthrough_cols = [
            name for name in self._docs.columns if name.lower() not in readings.columns
        ]
        row = struct(*map(quoted, passthrough_cols)).alias("row")
        documents = self._docs.select(struct(*_document_key()).alias("key"), row)
        is_first = row_number().over(Window.partitionBy("key").orderBy("row.text")) == 1
        deduplicated = documents.withColumn("first", is_first).filter("first")
        joined = readings.withColumn("key", struct("doc_id", "source", "size")).join(
            deduplicated, "key"
        )
        return joined.select(
            "doc_id", "row.*", *readings.drop("doc_id").columns
        ).orderBy("step")


def _document_key() -> list[Column]:
    size = zeroifnull(regexp_count(col("text").cast("string"), lit(WORD_PATTERN))).cast(
        "bigint"
    )
    return [
        col("doc_id"),
        col("source").cast("string").alias("source"),
        size.alias("size"),
    ]


def _point(progress: float | Column, weight: float | Column) -> Column:
    return struct(
        lit(progress).cast("double").alias("progress"),
        lit(weight).cast("double").alias("weight"),
    )


def _compute_source_weights(sizes: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return ``source_size``, the curve's ``pieces`` and their total area as ``weight``, per source with documents."""
    point = _point(col("progress"), col("weight")).alias("point")
    points = schedule.select(col("source").cast("string"), point)
    valid_points = points.filter(
        "point.progress BETWEEN 0 AND 1 AND point.weight >= 0 AND point.weight < double('inf')"
    )
    by_source = sizes.unionByName(valid_points, allowMissingColumns=True).groupBy(
        "source"
    )
    sources = by_source.agg(
        F.sum("size").alias("source_size"),
        sort_array(collect_set("point")).alias("points"),
    )
    return stage_compact(
        _integrate_curves(sources.dropna(subset="source_size")), "source-weights"
    )


def _integrate_curves(sources: DataFrame) -> DataFrame:
    """Convert sorted ``points`` to linear ``pieces``, each with the cumulative area ``before`` it, and a total area."""
    points, spans = col("points"), col("spans")

    def build_span(start: Column, stop: Column) -> Column:
        length = stop["progress"] - start["progress"]
        slope = try_divide(stop["weight"] - start["weight"], length)
        return start.withField("slope", slope).withField(
            "area", length * (start["weight"] + stop["weight"]) / 2
        )

    def sum_areas(span_array: Column) -> Column:
        return aggregate(span_array, lit(0.0), lambda acc, piece: acc + piece["area"])

    deduplicated = F.filter(
        points,
        lambda point, i: ~point["progress"].eqNullSafe(get(points, i + 1)["progress"]),
    )
    first, last = (
        _point(end, try_element_at(points, lit(i))["weight"])
        for end, i in ((0, 1), (1, -1))
    )
    all_spans = zip_with(
        array_prepend(points, first), array_append(points, last), build_span
    )
    pieces = transform(
        spans,
        lambda piece, i: piece.withField("before", sum_areas(F.slice(spans, 1, i))),
    )
    return (
        sources.withColumn("points", deduplicated)
        .withColumn("spans", F.filter(all_spans, lambda piece: piece["area"] > 0))
        .select(
            "source",
            "source_size",
            pieces.alias("pieces"),
            sum_areas(spans).alias("weight"),
        )
    )


def _invert_integral(pieces: Column, area: Column) -> Column:
    """Return the progress at which the integral reaches a positive ``area``, by solving a quadratic in one piece."""
    piece = element_at(F.filter(pieces, lambda piece: piece["before"] < area), -1)
    remaining_area = area - piece["before"]
    weight = piece["weight"]
    weight_at_root = sqrt(
        greatest(weight * weight + 2 * piece["slope"] * remaining_area, lit(0.0))
    )
    return piece["progress"] + 2 * remaining_area / (weight + weight_at_root)


def _compute_source_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: a common level times its weight, capped by ``max_epochs``.

    Sources reach their cap in order of size / weight. Assuming that only the sources before a given one are capped
    yields a lower bound on the level, which is exact for the first uncapped source. The level is the maximum bound.
    """
    saturation_order = try_divide("source_size", "weight").asc_nulls_last()
    measures = {"words": sum_of(col("source_size")), "weights": sum_of(col("weight"))}
    ranked = running_totals(
        sources.withColumn("all", lit(0)),
        ["all"],
        [saturation_order, "source"],
        measures,
    )
    ranked = stage_compact(ranked, "ranked-sources")

    remaining_words = share * col("words_overall") - max_epochs * zeroifnull(
        "words_before"
    )
    level = try_divide(
        remaining_words, col("weights_overall") - zeroifnull("weights_before")
    )
    (max_level,) = ranked.filter("weight > 0").agg(zeroifnull(F.max(level))).first()
    target = least(max_epochs * col("source_size"), max_level * col("weight")).alias(
        "target"
    )
    return ranked.select("source", "source_size", target, "weight", "pieces")


def _queue(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return each document with its source's size and target, and the ``words_before`` it in the source's random order.

    Slices are ranges of the random sort key, so the running totals do not depend on the number of slices.
    """
    num_slices = SLICES_PER_TASK * get_parallelism(sizes.sparkSession)
    keyed = sizes.withColumn(
        "draw", shiftrightunsigned(xxhash64(lit(seed), "doc_id", "size"), 1)
    )
    sliced = keyed.withColumn("slice", expr(f"draw DIV {2**63 // num_slices}"))

    def sum_preceding(*order_by: str, partition_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum("size").over(window))

    totals = sliced.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    offsets = totals.select(
        "source",
        "slice",
        sum_preceding("slice", partition_by=["source"]).alias("offset"),
    )
    local_sums = sliced.withColumn(
        "inside",
        sum_preceding("draw", "doc_id", "size", partition_by=["source", "slice"]),
    )
    joined = lookup_join(
        local_sums, lookup_join(offsets, sources, ["source"]), ["source", "slice"]
    )
    return joined.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "offset + inside AS words_before",
    )


def _assign_steps(sorted_df: DataFrame) -> DataFrame:
    """Number sorted rows consecutively. Range partition bounds are sampled, so rows are staged before counting."""
    position_cols = {
        "range": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    staged_df = stage_compact(sorted_df.withColumns(position_cols), "training-order")
    ranges = staged_df.groupBy("range").agg(
        count("*").alias("rows"), F.max("place").alias("last_place")
    )
    offsets = ranges.select(
        "range",
        (F.sum("rows").over(Window.orderBy("range")) - col("last_place")).alias(
            "shift"
        ),
    )
    return staged_df.join(broadcast(offsets), "range").selectExpr(
        "place + shift AS step", *sorted_df.columns
    )
