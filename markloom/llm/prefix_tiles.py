"""Per-tile processing for the prefix join: filter group pairs, then expand them to member pairs and verify those."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from markloom.operators.components import find_component_roots

# Intersection sizes are computed by multiplying binary incidence matrices, in chunks of this many shingles.
SHINGLES_PER_PRODUCT = 4_096


class Block(NamedTuple):
    """Columnar groups: set size and prefix per group; group index, id, document count and shared shingles per member."""

    sizes: np.ndarray
    prefixes: pa.ListArray
    group_of: np.ndarray
    ids: np.ndarray
    documents: np.ndarray
    shared: pa.ListArray

    @classmethod
    def of(cls, groups: pa.StructArray) -> "Block":
        sizes, prefixes, members = groups.flatten()
        ids, doc_counts, shared_shingles = members.flatten().flatten()
        return cls(
            sizes.to_numpy(),
            prefixes,
            _parent_indices(members),
            ids.to_numpy(),
            doc_counts.to_numpy(),
            shared_shingles,
        )


def verify_tiles(
    left_blocks: pa.ListArray, right_blocks: pa.ListArray, threshold_pct: int
) -> np.ndarray:
    """Return a 3-row array: linked member ids, their minimum component id, and their linked document count, per tile.

    A tile is a pair of group lists. An empty right list means a self-join of the left block.
    """
    results = [np.empty((3, 0), np.int64)]
    for left_groups, right_groups in zip(left_blocks, right_blocks):
        left = Block.of(left_groups.values)
        right = Block.of(right_groups.values) if len(right_groups) else left
        results.append(
            _summarise_links(
                left, right, *_find_linked_members(left, right, threshold_pct)
            )
        )
    return np.concatenate(results, axis=1)


def _find_linked_members(
    left: Block, right: Block, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    min_sizes = np.minimum.outer(left.sizes, right.sizes)
    max_sizes = np.maximum.outer(left.sizes, right.sizes)
    group_pairs = (100 * min_sizes >= threshold_pct * max_sizes) & (
        _intersection_sizes(left.prefixes, right.prefixes) > 0
    )

    candidates = group_pairs[np.ix_(left.group_of, right.group_of)]
    if left is right:
        candidates = np.triu(candidates, 1)
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    intersection = _intersection_sizes(
        left.shared.take(rows), right.shared.take(columns)
    )
    union = (
        np.add.outer(
            left.sizes[left.group_of[rows]], right.sizes[right.group_of[columns]]
        )
        - intersection
    )
    left_idx, right_idx = np.nonzero(
        candidates[np.ix_(rows, columns)]
        & (100 * intersection >= threshold_pct * union)
    )
    return rows[left_idx], columns[right_idx]


def _summarise_links(
    left: Block, right: Block, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    ids = np.union1d(left.ids, right.ids)
    endpoints = (
        np.searchsorted(ids, left.ids)[left_idx],
        np.searchsorted(ids, right.ids)[right_idx],
    )
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, endpoints[0], right.documents[right_idx])
    np.add.at(link_counts, endpoints[1], left.documents[left_idx])
    return np.stack(
        [ids, ids[find_component_roots(len(ids), *endpoints)], link_counts]
    )[:, link_counts > 0]


def _intersection_sizes(
    left_lists: pa.ListArray, right_lists: pa.ListArray
) -> np.ndarray:
    """Return the intersection size of every pair of left and right lists. Lists must not contain duplicates."""
    overlaps = np.zeros((len(left_lists), len(right_lists)), np.int64)
    left_values = left_lists.flatten().unique()
    common_values = left_values.filter(pc.is_in(left_values, right_lists.flatten()))
    sides = [
        (
            len(lists),
            _parent_indices(lists),
            pc.index_in(lists.flatten(), common_values).fill_null(-1).to_numpy(),
        )
        for lists in (left_lists, right_lists)
    ]
    for offset in range(0, len(common_values), SHINGLES_PER_PRODUCT):
        n_cols = min(SHINGLES_PER_PRODUCT, len(common_values) - offset)
        left, right = (
            _incidence_matrix(n_rows, n_cols, rows, columns - offset)
            for n_rows, rows, columns in sides
        )
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps


def _incidence_matrix(
    n_rows: int, n_cols: int, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((n_rows, n_cols), np.float32)
    in_bounds = (columns >= 0) & (columns < n_cols)
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return pc.list_parent_indices(lists).to_numpy()
