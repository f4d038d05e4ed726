"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow column. For use inside tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The bytes that separate words: white space alone, or every ASCII character but letters and digits.
WHITESPACE = b" \t\n\v\f\r"
WHITESPACE_AND_PUNCTUATION = bytes(
    byte for byte in range(128) if not chr(byte).isalnum()
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of text ``i`` are those from ``bounds[i]`` up to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return lengths_to_segment_ids(self.counts)

    def spelled(self) -> pa.Array:
        """The words themselves, as bytes."""
        # Words and the gaps between them take turns, so every other piece of the buffer is a word.
        edges = np.append(
            np.column_stack([self.starts, self.starts + self.lengths]), len(self.data)
        )
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers).take(
            np.arange(0, len(edges) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        return hash_ranges(self.data, self.starts, self.lengths)


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts in a row, each followed by a line feed, and where each begins. Null counts as empty."""
    empty, line_feed = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    ended = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, line_feed
    )
    offsets = lengths_to_offsets(pc.binary_length(ended).to_numpy())
    return (
        ended.buffers()[2][: offsets[-1]].to_pybytes() if len(texts) else b""
    ), offsets


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> Words:
    """Split at ``separators``, which must include the line feed. ``lower`` affects only the letters A to Z."""
    raw, offsets = concat_text_bytes(texts)
    inside = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts = edges[::2].copy()
    # The padding lets the last word be read eight bytes at a time.
    data = np.frombuffer((raw.lower() if lower else raw) + bytes(8), np.uint8)
    return Words(data, starts, edges[1::2] - starts, np.searchsorted(starts, offsets))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """The hash that each string would have as a word."""
    raw, offsets = concat_text_bytes(strings)
    return hash_ranges(
        np.frombuffer(raw + bytes(8), np.uint8), offsets[:-1], np.diff(offsets) - 1
    )


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash ranges of a buffer that ends in eight bytes of padding."""
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = (
        mix64(eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    word = np.repeat(long, further)
    skipped = 8 * (positions_in_segments(further) + 1)
    pieces = (
        eights[starts[word] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
    )
    hashes[long] += segment_sums(
        mix64(mix64(skipped.astype(np.uint64)) ^ pieces), lengths_to_offsets(further)
    )
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers after which each bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_windows(
    hashes: np.ndarray, owners: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first word of every run of ``width`` words that lies within one text."""
    count = max(len(hashes) - width + 1, 0)
    rolled = hashes[:count].copy()
    for step in range(1, width):
        rolled *= GOLDEN_GAMMA
        rolled += hashes[step : step + count]
    firsts = np.flatnonzero(owners[:count] == owners[width - 1 : width - 1 + count])
    return mix64(rolled[firsts]), firsts


def count_values_by_group(
    values: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each owner's distinct values, ordered by owner and value: the values, their owners and their counts."""
    order = np.argsort(values)
    # A stable sort of narrow integers is a radix sort.
    order = order[
        np.argsort(
            owners.astype(np.min_scalar_type(owners.max(initial=0)))[order],
            kind="stable",
        )
    ]
    values, owners = values[order], owners[order]
    firsts = run_starts(values, owners)
    return values[firsts], owners[firsts], np.diff(firsts, append=len(values))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The rows that differ from the row before in any of the columns, and the first."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def lengths_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """For runs of the given lengths, the number of each element's run."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_segments(counts: np.ndarray) -> np.ndarray:
    """For runs of the given lengths, each element's place in its run."""
    bounds = lengths_to_offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; 0 for an empty one."""
    filled = np.flatnonzero(np.diff(bounds))
    partial = np.add.reduceat(values[: bounds[-1]], bounds[filled])
    sums = np.zeros(len(bounds) - 1, partial.dtype)
    sums[filled] = partial
    return sums


def group_into_lists(
    values: np.ndarray | pa.Array, owners: np.ndarray, count: int
) -> pa.ListArray:
    """One list for each of ``count`` owners, from values that are ordered by owner."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(count + 1)).astype(np.int32), values
    )
