"""Approximate nearest neighbours by cosine similarity, using an inverted file (IVF) index and adaptive dimension scans.

Each vector is assigned to its nearest centroid, and large inverted lists are split into shards. Queries are routed to
the shards of the lists they probe. The first pass probes the nearest lists; its k-th best score is the threshold for
pruning candidates early when scanning the remaining lists.
"""

import logging
import math
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from markloom.llm.blocks import Columns, map_partitions
from markloom.llm.dimension_scan import InvertedListScanner, ScanPlan, l2_normalise
from markloom.llm.words import lengths_to_offsets, positions_in_segments, run_starts
from markloom.operators.skew import repartition_for_parallelism
from markloom.workspace import literal_table, stage_compact, stage_table

log = logging.getLogger(__name__)

NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
KMEANS_PASSES = 8
CALIBRATION_QUERIES = 500
VECTORS_PER_BLOCK = 512
# Approximate cap on vector elements per shard. Shards are also capped at twice the average list size.
SHARD_VALUES = 1 << 21


class IndexConfig(NamedTuple):
    """Settings for building and searching the index.

    Up to ``max_sample`` vectors are sampled. Half train the centroids, and the other half calibrate how many lists a
    query must probe to reach ``target_recall``. The first pass probes the nearest lists until it has at least
    ``first_candidates`` candidates. A pruning test at level ``significance`` runs every ``block_width`` dimensions.
    """

    max_sample: int = 20_000
    target_recall: float = 0.98
    first_candidates: int = 256
    block_width: int = 16
    significance: float = 0.002
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, config: IndexConfig = IndexConfig()
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank`` (from 1), ``vec_id``, exact cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and
    matches all other vectors if there are at most ``k``. Ties are broken by smallest id. A row is dropped if its id or
    vector is null, or the vector is zero, contains a null or non-finite value, or does not have the most common
    dimension. Rows are deduplicated by id, keeping the lexicographically largest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    candidates = stage_compact(_select_valid_vectors(vectors), "vectors")
    dim_counts = candidates.groupBy(size("vector").alias("length")).count()
    if (most_common_dim := dim_counts.orderBy(desc("count"), "length").first()) is None:
        return literal_table(vectors.sparkSession, [], NEIGHBOURS_SCHEMA)
    has_expected_dim = size("vector") == most_common_dim["length"]
    index = InvertedLists(
        candidates.filter(has_expected_dim), most_common_dim["count"], k, config
    )
    return index.search(
        stage_compact(
            _select_valid_vectors(queries).filter(has_expected_dim), "queries"
        )
    )


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours in ``retrieved``, or 1 if ``ground_truth`` is empty."""
    total = ground_truth.count()
    return (
        ground_truth.join(retrieved, ["query_id", "vec_id"], "left_semi").count()
        / total
        if total
        else 1.0
    )


class InvertedLists:
    """A sharded IVF index over ``n_vectors`` valid vectors."""

    def __init__(
        self, vectors: DataFrame, n_vectors: int, k: int, config: IndexConfig
    ) -> None:
        # Filter before the limit; otherwise every task would send a full-size sample to be merged.
        sample_key = pmod(xxhash64(lit(config.seed), "vec_id"), lit(n_vectors))
        sample_df = (
            vectors.filter(sample_key < config.max_sample)
            .orderBy(sample_key, "vec_id")
            .limit(config.max_sample)
        )
        sample = l2_normalise(
            _to_matrix(sample_df.toArrow()["vector"].combine_chunks())
        )
        centroids = _fit_centroids(
            sample[::2], min(math.isqrt(n_vectors) // 2, len(sample) // 20) + 1
        )
        self._centroids, self._k = centroids, k
        self._first_candidates = max(config.first_candidates, k + 1)
        self._probes = _calibrate_probe_count(
            centroids, sample[1::2], k, config.target_recall
        )
        self._plan = ScanPlan.draw(
            sample.shape[1], config.block_width, config.significance, config.seed
        )
        log.info("Queries probe %d of %d lists", self._probes, len(centroids))

        def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block in _blocks(batches):
                yield *block.columns, (
                    l2_normalise(_to_matrix(block["vector"])) @ centroids.T
                ).argmax(axis=1)

        assigned = stage_table(
            map_partitions(
                vectors, assign_lists, f"{vectors.schema.toDDL()}, list int"
            ),
            "inverted-lists",
        )
        list_ids, list_sizes = assigned.groupBy("list").count().toArrow().columns
        self._sizes = np.zeros(len(centroids), np.int64)
        self._sizes[list_ids.to_numpy()] = list_sizes.to_numpy()
        rows_per_shard = max(
            1, min(2 * n_vectors // len(centroids), SHARD_VALUES // sample.shape[1])
        )
        self._shards = -(-self._sizes // rows_per_shard)
        offset, n_shards = (
            lit(values)[col("list")]
            for values in (lengths_to_offsets(self._shards), self._shards)
        )
        self._rows = assigned.select(
            (offset + pmod(xxhash64("vec_id"), n_shards)).alias("shard"),
            "vec_id",
            "vector",
        )

    def search(self, queries: DataFrame) -> DataFrame:
        unbounded_queries = queries.withColumn("floor", lit(-1.0))
        first_pass = stage_compact(
            self._best(self._scan(self._route(unbounded_queries, first=True))),
            "first-neighbours",
        )
        thresholds = first_pass.filter(col("rank") == self._k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        second_pass = self._scan(
            self._route(queries.join(thresholds, "vec_id"), first=False)
        )
        return self._best(first_pass.drop("rank").unionByName(second_pass))

    def _route(self, queries: DataFrame, first: bool) -> DataFrame:
        """Return one row per query and ``shard`` to probe in the first pass (if ``first``) or the second pass."""
        centroids = self._centroids
        list_sizes = self._sizes
        n_shards = self._shards
        n_probes = self._probes
        min_candidates = self._first_candidates

        def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block in _blocks(batches):
                ranked_lists = np.argsort(
                    -l2_normalise(_to_matrix(block["vector"])) @ centroids.T,
                    axis=1,
                    kind="stable",
                )
                in_first_pass = (
                    np.cumsum(list_sizes[ranked_lists], axis=1)
                    - list_sizes[ranked_lists]
                    < min_candidates
                )
                probe_mask = (
                    in_first_pass
                    if first
                    else ~in_first_pass & (np.arange(len(centroids)) < n_probes)
                )
                list_ids = ranked_lists[probe_mask]
                shard_ids = np.repeat(
                    lengths_to_offsets(n_shards)[list_ids], n_shards[list_ids]
                ) + positions_in_segments(n_shards[list_ids])
                offsets = lengths_to_offsets(
                    (n_shards[ranked_lists] * probe_mask).sum(axis=1)
                )
                yield *block.columns, pa.ListArray.from_arrays(
                    offsets.astype(np.int32), shard_ids
                )

        routed_queries = map_partitions(
            queries, assign_shards, f"{queries.schema.toDDL()}, shards array<bigint>"
        )
        return routed_queries.select(
            explode("shards").alias("shard"), "vec_id", "vector", "floor"
        )

    def _scan(self, routed_queries: DataFrame) -> DataFrame:
        """Search each shard for the neighbours of the queries routed to it.

        Indexed vectors have a null ``floor`` and sort first, so they are loaded before the shard's queries stream in.
        """
        plan, k = self._plan, self._k

        def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            loaded_shard, scanner = None, None
            for (shard, is_query), runs in groupby(
                _iter_shard_runs(batches), key=lambda run: run[0]
            ):
                if not is_query:
                    rows = pa.concat_batches([rows for _, rows in runs])
                    loaded_shard = shard
                    scanner = InvertedListScanner(
                        plan, rows["vec_id"].to_numpy(), _to_matrix(rows["vector"])
                    )
                elif shard == loaded_shard:
                    for _, rows in runs:
                        query_ids = rows["vec_id"].to_numpy()
                        thresholds = rows["floor"].to_numpy()
                        yield scanner.nearest(
                            query_ids, _to_matrix(rows["vector"]), thresholds, k
                        )

        partitioned = repartition_for_parallelism(
            self._rows.unionByName(routed_queries, allowMissingColumns=True), ["shard"]
        )
        ordered = partitioned.sortWithinPartitions("shard", isnotnull("floor"))
        return map_partitions(
            ordered, scan_partition, "query_id bigint, vec_id bigint, score double"
        )

    def _best(self, candidates: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= self._k)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.filter(
        isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
    )
    return valid_vectors.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def _fit_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run spherical k-means on randomly ordered unit vectors. Empty clusters keep their previous centroid."""
    centroids = np.unique(sample[:n_clusters], axis=0)
    for _ in range(KMEANS_PASSES):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (sample @ centroids.T).argmax(axis=1), sample)
        update_mask = sums.any(axis=1)
        centroids[update_mask] = l2_normalise(sums[update_mask])
    return centroids


def _calibrate_probe_count(
    centroids: np.ndarray, sample: np.ndarray, k: int, target_recall: float
) -> int:
    """Return the number of lists to probe to reach ``target_recall`` against a brute-force search of the sample."""
    if len(sample) <= k or target_recall >= 1:
        return len(centroids)
    queries = sample[:CALIBRATION_QUERIES]
    distances = -queries @ sample.T
    np.fill_diagonal(distances, np.inf)
    list_ids = (sample @ centroids.T).argmax(axis=1)[
        np.argpartition(distances, k - 1, axis=1)[:, :k]
    ]
    ranks = np.argsort(np.argsort(-queries @ centroids.T, axis=1), axis=1)
    return (
        int(
            np.quantile(
                np.take_along_axis(ranks, list_ids, axis=1),
                target_recall,
                method="higher",
            )
        )
        + 1
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), VECTORS_PER_BLOCK):
            yield batch.slice(start, VECTORS_PER_BLOCK)


def _iter_shard_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Yield ``((shard, is_query), rows)`` for each run of consecutive rows with the same key in a batch."""
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        is_query = batch["floor"].is_valid().to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            [*run_starts(shard_ids, is_query).tolist(), len(batch)]
        ):
            yield (shard_ids[start], is_query[start]), batch[start:stop]
