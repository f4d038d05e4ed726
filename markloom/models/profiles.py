"""Cluster students into profiles by their component scores.

Implements k-means with Lloyd's algorithm. Spark's ``KMeans`` initialises by sampling partitions, so its result
depends on the size of the Spark cluster. This version initialises from equal-frequency bins of final score,
which is deterministic and can only improve on grouping by that score alone.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    element_at,
    expr,
    floor,
    lit,
)

from markloom.course import STANDARD_COURSE, Course
from markloom.functions.generators import pushdown_barrier
from markloom.functions.scoring import clip_to_unit
from markloom.plans.scoring import filter_graded
from markloom.workspace import literal_table, stage_table

# K-means has converged once at most this fraction of students would be reassigned.
CONVERGENCE_FRACTION = 0.02
# Each iteration reduces within-cluster variance, so k-means terminates. The run fails if it exceeds this limit.
MAX_PASSES = 1_000
# Number of final score bins over [0, 1] used to build the initial clusters.
SCORE_STEPS = 2_000
# Round centroids before assignment, so that floating-point summation order cannot change a profile.
ANCHOR_DIGITS = 10

_SCHEMA = "sid string, final_score double, profile_no int, distance double"

Point = list[float]


class _Cluster(NamedTuple):
    label: int
    size: int
    mean_score: float
    centre: Point
    n_newcomers: int


def cluster_student_profiles(
    results: DataFrame, course: Course = STANDARD_COURSE, n_profiles: int = 4
) -> DataFrame:
    """Return each graded student's ``profile_no`` and ``distance`` to that profile's centroid.

    Profiles are numbered from 1 by ascending mean final score. Features are the component scores clipped to [0, 1].
    """
    feature_columns = course.component_scores
    features = filter_graded(results).select(
        "sid",
        "final_score",
        *(clip_to_unit(name).alias(name) for name in feature_columns),
    )
    points = _StudentPoints(stage_table(features, "student-points"), feature_columns)
    initial_centroids = points.starting_centres(n_profiles)
    if not initial_centroids:
        return literal_table(results.sparkSession, [], _SCHEMA)

    assignment_centroids, clusters = points.settle(initial_centroids, n_profiles)
    ranked = sorted(clusters, key=lambda cluster: (cluster.mean_score, cluster.label))
    profile_no = array_position(
        lit([cluster.label for cluster in ranked]), _nearest("to_anchors")
    ).cast("int")
    distances_df = points.with_distances(
        to_anchors=assignment_centroids,
        to_centres=[cluster.centre for cluster in ranked],
    )
    return distances_df.withColumn("profile_no", profile_no).select(
        "sid",
        "final_score",
        "profile_no",
        element_at("to_centres", col("profile_no")).alias("distance"),
    )


def _nearest(distances: str) -> Column:
    return array_position(distances, array_min(distances))


class _StudentPoints:
    """K-means operations on student features. Each scan is a single Spark aggregation with a bounded result size."""

    def __init__(self, students: DataFrame, feature_columns: Sequence[str]) -> None:
        self._students = students
        self._axes = feature_columns

    def starting_centres(self, n_clusters: int) -> list[Point]:
        """Return the centroids of equal-frequency final score bins. Ties may produce fewer than ``n_clusters``."""
        bin_index = floor(clip_to_unit("final_score") * SCORE_STEPS)
        score_bins = self._groups(self._students, bin_index, bin_index)
        total = sum(score_bin.size for score_bin in score_bins)
        cumulative_size = 0
        clusters = defaultdict(list)
        for score_bin in score_bins:
            clusters[
                (cumulative_size + score_bin.size // 2) * n_clusters // total
            ].append(score_bin)
            cumulative_size += score_bin.size
        return [
            np.average(
                [score_bin.centre for score_bin in cluster],
                axis=0,
                weights=[score_bin.size for score_bin in cluster],
            ).tolist()
            for cluster in clusters.values()
        ]

    def settle(
        self, centroids: list[Point], n_clusters: int
    ) -> tuple[list[Point], list[_Cluster]]:
        """Run Lloyd's algorithm to convergence and return the centroids used for assignment and their clusters."""
        prev_centroids, clusters = centroids, []
        for _ in range(MAX_PASSES):
            new_centroids = np.round(centroids, ANCHOR_DIGITS).tolist()
            if len(new_centroids) < n_clusters:
                new_centroids += self._farthest_points(new_centroids)
            distances_df = self.with_distances(
                to_new=new_centroids, to_old=prev_centroids
            )
            new_clusters = self._groups(
                distances_df, _nearest("to_new"), _nearest("to_old")
            )
            reassigned_fraction = sum(
                cluster.n_newcomers for cluster in new_clusters
            ) / sum(cluster.size for cluster in new_clusters)
            if (
                len(new_clusters) == len(clusters)
                and reassigned_fraction <= CONVERGENCE_FRACTION
            ):
                return prev_centroids, clusters
            prev_centroids = new_centroids
            clusters = new_clusters
            centroids = [cluster.centre for cluster in new_clusters]
        raise RuntimeError(f"The profiles have not settled after {MAX_PASSES} passes.")

    def with_distances(self, **point_lists: list[Point]) -> DataFrame:
        """Return the students with an array column of Euclidean distances for each list of points."""
        df = self._students
        for name, points in point_lists.items():
            distances = expr(
                f"array({', '.join(map(self._distance_to, range(len(points))))})"
            )
            # Pass the points as a column value instead of inlining them, so that iterations reuse the generated code.
            df = df.withColumn("points", pushdown_barrier(lit(points))).withColumn(
                name, distances
            )
        return df.drop("points")

    def _distance_to(self, point_index: int) -> str:
        diffs = [
            f"({feature} - points[{point_index}][{feature_index}])"
            for feature_index, feature in enumerate(self._axes)
        ]
        sum_of_squares = " + ".join(f"{diff} * {diff}" for diff in diffs)
        return f"sqrt({sum_of_squares})"

    def _groups(
        self, df: DataFrame, label: Column, prev_label: Column
    ) -> list[_Cluster]:
        labelled = df.withColumns({"label": label, "earlier_label": prev_label})
        cluster_stats = labelled.groupBy("label").agg(
            count("*"),
            avg("final_score"),
            array(*map(avg, self._axes)),
            expr("count_if(label <> earlier_label)"),
        )
        return sorted(_Cluster(*row) for row in cluster_stats.collect())

    def _farthest_points(self, centroids: list[Point]) -> list[Point]:
        """Return the point farthest from its nearest centroid, to seed a missing cluster.

        The result is empty if every point coincides with a centroid.
        """
        min_distance = array_min("distances")
        candidates = self.with_distances(distances=centroids).filter(
            min_distance > 10.0 ** (1 - ANCHOR_DIGITS)
        )
        return [
            list(row)
            for row in candidates.orderBy(min_distance.desc(), *self._axes)
            .select(*self._axes)
            .take(1)
        ]
