"""Connected components of a graph.

Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). It never increases the edge count, and shortens paths geometrically rather than one hop at a time.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, when

from markloom.operators.columns import to_long
from markloom.operators.skew import lookup_join, filter_by_keys, split_by_keys
from markloom.workspace import ship_library, stage_compact, stage_table

# Maximum number of nodes a task holds in memory while merging edges within its partition.
NODES_PER_MERGE = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    A component is excluded from later iterations as soon as it converges to a star.
    The loop runs until all components have converged, with no iteration limit.
    """
    endpoint_columns = edges.columns
    links = edges.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("root"),
    ).filter("node <> root")
    converged = []
    max_edges = max(1, NODES_PER_MERGE // 2)
    while True:
        links = stage_compact(links, "links")
        # Larger partitions merge more edges locally. If all edges fit in a single merge, the result is final.
        n_partitions = max(1, -(-links.count() // max_edges))
        links = stage_table(
            _merge_within_partitions(links.coalesce(n_partitions), max_edges),
            "components",
        )
        if (
            n_partitions == 1
            or (
                unconverged_roots := stage_compact(
                    _unconverged_roots(links), "unfinished-components"
                )
            ).isEmpty()
        ):
            break
        stars, unconverged_links = split_by_keys(links, unconverged_roots)
        converged.append(stars)
        links = _small_star(_large_star(unconverged_links))
    stars = reduce(DataFrame.unionByName, converged, links)
    return stars.unionByName(stars.selectExpr("root AS node", "root").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    parents = links.groupBy("node").agg(F.min("root")).toDF("root", "parent")
    joined = lookup_join(links, parents, ["root"], "left")
    return joined.select("node", coalesce("parent", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        lookup_join(links, min_neighbours, ["node"])
        .select(source_node, "least")
        .toDF("node", "root")
        .distinct()
    )


def _unconverged_roots(links: DataFrame) -> DataFrame:
    """Return roots that are not the centre of a star, because they have a parent or a child with another edge."""
    endpoints = to_long(
        links,
        ["root"],
        ["vertex", "has_root"],
        [("node", lit(True)), ("root", lit(False))],
    )
    internal_nodes = (
        endpoints.groupBy("vertex")
        .agg(expr("count(*) > 1 AND bool_or(has_root) AS is_joint"))
        .filter("is_joint")
    )
    return (
        filter_by_keys(endpoints, internal_nodes.select("vertex"))
        .select("root")
        .distinct()
    )


def _merge_within_partitions(links: DataFrame, max_edges: int) -> DataFrame:
    """Collapse edges into stars within each partition. This map-side combine only reduces the iteration count."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            while len(buffer) > max_edges:
                yield _edges_to_stars(buffer[:max_edges])
                buffer = buffer[max_edges:]
        if buffer is not None:
            yield _edges_to_stars(buffer)

    ship_library(links.sparkSession)
    return links.mapInArrow(merge_partition, links.schema)


def _edges_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(edges.columns)
    node_ids = endpoints.unique().sort()
    roots = find_component_roots(
        len(node_ids), *pc.index_in(endpoints, node_ids).to_numpy().reshape(2, -1)
    )
    non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
    return pa.record_batch(
        [node_ids.take(non_roots), node_ids.take(roots[non_roots])], schema=edges.schema
    )


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component. Nodes are numbered from 0; edges must fit in one task."""
    roots = np.arange(n_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots
