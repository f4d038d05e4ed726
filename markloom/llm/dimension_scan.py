"""Adaptive scan of one inverted list of vectors (Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search:
with Reliable and Efficient Distance Comparison Operations", 2023).

After a random rotation, the fraction of any squared distance in the first ``d`` of ``D`` dimensions follows a
Beta(d/2, (D - d)/2) distribution. After each block of columns, the scan tests the hypothesis that a candidate is as
close as the query's current k-th neighbour, and prunes the candidate if the hypothesis is rejected.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from markloom.llm.words import positions_in_segments, run_starts

# Memory limits: the number of query-candidate distances, and of gathered vector values, held at once.
PAIRS_PER_SCAN = 1 << 19
VALUES_PER_GATHER = 1 << 20
# While more than this fraction of the pairs remains, one matrix product is cheaper than per-pair computation.
DENSE_FRACTION = 0.05
# Allows for rounding error in rotated distances, so that ties are never pruned.
PRUNING_TOLERANCE = 1e-9


class ScanPlan(NamedTuple):
    """The rotation, its column block boundaries, and each block's upper bound on the cumulative distance fraction."""

    rotation: np.ndarray
    cuts: list[int]
    plausible_shares: list[float]

    @classmethod
    def draw(
        cls, dimensions: int, block_width: int, significance: float, seed: int
    ) -> "ScanPlan":
        """Sample a plan in which each test prunes a true neighbour with probability at most ``significance``."""
        rng = np.random.default_rng(seed)
        bounds = [*range(0, dimensions, block_width), dimensions]
        samples = (
            rng.beta(scanned / 2, (dimensions - scanned) / 2, 200_000)
            for scanned in bounds[1:-1]
        )
        fractions = [
            float(np.quantile(sample, 1 - significance)) if significance else 1.0
            for sample in samples
        ]
        return cls(
            np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0],
            bounds,
            [*fractions, 1.0],
        )

    def column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        rotated = l2_normalise(vectors) @ self.rotation
        return [
            np.ascontiguousarray(rotated[:, start:stop])
            for start, stop in pairwise(self.cuts)
        ]


class InvertedListScanner:
    """Scans one inverted list, storing its vectors in column blocks for reuse across queries."""

    def __init__(self, plan: ScanPlan, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._plan = plan
        self._ids = ids
        self._vectors = vectors
        self._blocks = plan.column_blocks(vectors)

    def nearest(
        self, ids: np.ndarray, vectors: np.ndarray, min_scores: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return query ids, candidate ids and exact cosine similarities for each query's top ``k`` candidates.

        Self-matches and candidates below the query's minimum score are excluded.
        """
        batch_size = max(1, PAIRS_PER_SCAN // len(self._ids))
        batches = [
            slice(start, start + batch_size) for start in range(0, len(ids), batch_size)
        ]
        results = [
            self._nearest(ids[batch], vectors[batch], min_scores[batch], k)
            for batch in batches
        ]
        return [np.concatenate(column) for column in zip(*results)]

    def surviving_distances(self, vectors: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return the query-by-candidate squared distances between unit vectors, with infinity for pruned pairs."""
        distances = np.zeros((len(vectors), len(self._ids)))
        active = np.ones(distances.shape, bool)
        for queries, block, share in zip(
            self._plan.column_blocks(vectors), self._blocks, self._plan.plausible_shares
        ):
            thresholds = share * radii + PRUNING_TOLERANCE
            if np.count_nonzero(active) > DENSE_FRACTION * active.size:
                distances += (
                    np.add.outer((queries**2).sum(axis=1), (block**2).sum(axis=1))
                    - 2 * queries @ block.T
                )
                active &= distances <= thresholds[:, None]
            else:
                pairs = np.nonzero(active)
                distances[pairs] += ((queries[pairs[0]] - block[pairs[1]]) ** 2).sum(
                    axis=1
                )
                active[pairs] = distances[pairs] <= thresholds[pairs[0]]
        return np.where(active, distances, np.inf)

    def _nearest(
        self, ids: np.ndarray, vectors: np.ndarray, min_scores: np.ndarray, k: int
    ) -> list[np.ndarray]:
        distances = self.surviving_distances(vectors, 2 - 2 * min_scores)
        distances[ids[:, None] == self._ids] = np.inf
        kth_index = min(k, len(self._ids)) - 1
        kth_distance = np.partition(distances, kth_index, axis=1)[:, kth_index, None]
        query, candidate = np.nonzero(
            np.isfinite(distances) & (distances <= kth_distance + PRUNING_TOLERANCE)
        )

        batches = np.array_split(
            np.arange(len(query)),
            1 + len(query) * vectors.shape[1] // VALUES_PER_GATHER,
        )
        scores = np.concatenate(
            [
                cosine_similarities(
                    vectors[query[batch]], self._vectors[candidate[batch]]
                )
                for batch in batches
            ]
        )
        order = np.lexsort((self._ids[candidate], -scores, query))
        top_k = order[
            positions_in_segments(np.diff(run_starts(query), append=len(query))) < k
        ]
        return [ids[query[top_k]], self._ids[candidate[top_k]], scores[top_k]]


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute cosine similarity row by row, so that a pair gets an identical score in any batch."""
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    return (left * right).sum(axis=1) / (
        np.sqrt((left**2).sum(axis=1)) * np.sqrt((right**2).sum(axis=1))
    )


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact and keeps its squares within the range of doubles."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
