"""Build the set of word shingles for each text, represented as 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from markloom.llm.words import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    hash_windows,
    group_into_lists,
    positions_in_segments,
    mix64,
    split_words,
    segment_sums,
    count_values_by_group,
)


class ShingleSets(NamedTuple):
    """The distinct shingles of a block of texts, ordered by text, and the size of each text's set."""

    hashes: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each shingle set."""
        lanes = [
            segment_sums(lane, lengths_to_offsets(self.sizes))
            for lane in (self.hashes, mix64(self.hashes + GOLDEN_GAMMA))
        ]
        return pa.Array.from_buffers(
            pa.binary(16), len(self.sizes), [None, pa.py_buffer(np.column_stack(lanes))]
        )

    def as_lists(self, fraction: float = 1.0) -> pa.ListArray:
        """Return one shingle list per text, sampled to the lowest ``fraction`` of the hash space."""
        is_sampled = self.hashes <= np.uint64(min(int(fraction * 2**64), 2**64 - 1))
        return group_into_lists(
            self.hashes[is_sampled].view(np.int64),
            self.owners[is_sampled],
            len(self.sizes),
        )


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build sets of ``width``-word shingles. A shorter text yields one shingle, and a text with no words yields none."""
    words = split_words(texts)
    hashes = words.hashes()
    text_idx = words.owners
    word_counts = words.counts
    windows, window_starts = hash_windows(hashes, text_idx, width)

    short_idx = np.flatnonzero((word_counts > 0) & (word_counts < width))
    positional_hashes = (
        hashes[(word_counts < width)[text_idx]]
        + positions_in_segments(word_counts[short_idx]).astype(np.uint64) * GOLDEN_GAMMA
    )
    short_text_hashes = segment_sums(
        mix64(positional_hashes), lengths_to_offsets(word_counts[short_idx])
    )

    shingles, shingle_text_idx, _ = count_values_by_group(
        np.concatenate([windows, short_text_hashes]),
        np.concatenate([text_idx[window_starts], short_idx]),
    )
    return ShingleSets(
        shingles, shingle_text_idx, np.bincount(shingle_text_idx, minlength=len(texts))
    )
