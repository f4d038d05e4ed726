"""A discrete hidden Markov model, trained with Baum-Welch across any number of partitions.

Follows Rabiner, "A Tutorial on Hidden Markov Models" (1989), with the forward variables rescaled at every time step
to avoid underflow on long sequences. Computation is vectorized across all sequences in a block.

Long sequences are split into segments that are batched the same way, so a book-length input does not cause a straggler.
The result is exact: each segment is first reduced to a state-to-state transfer matrix, and chaining these matrices
gives the forward and backward variables at every segment boundary.
"""

import logging
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from markloom.llm.blocks import Columns, iter_blocks, map_partitions
from markloom.llm.words import lengths_to_offsets, positions_in_segments, segment_sums

log = logging.getLogger(__name__)

# Each sequence is stored as a binary value of packed symbols with this dtype.
SYMBOL = np.dtype("<u2")
SYMBOL_BLOCK_BYTES = 2 << 20
# Transfer matrices cost more per symbol and only pay off when few sequences would otherwise share a time step. A
# sequence is therefore split, into segments of SEGMENT_SYMBOLS symbols, only if it exceeds LONG_SHARE of its block.
LONG_SHARE = 1 / 32
SEGMENT_SYMBOLS = 512
# Rescaling interval for transfer matrices. A product of this many probabilities is well clear of underflow.
STEPS_PER_RESCALING = 4
# Total pseudocount for smoothing each state's emissions, distributed according to corpus-wide symbol frequencies.
PRIOR_SYMBOLS = 1_000
# A high initial self-transition probability lets states converge on languages and registers within a few passes.
INITIAL_PERSISTENCE = 0.999


class Sequences(NamedTuple):
    """Segments of non-empty sequences, packed in time-major order: all first symbols, then all second ones, and so on.

    Segments are sorted by descending length, so those active at any time step are a prefix of the previous step's.
    ``cuts[n]`` holds the segment indices before and after the n-th split of every sequence that has one. ``places``
    maps each input symbol to its packed index, and ``bounds`` holds each sequence's offsets into ``places``.
    """

    symbols: np.ndarray
    steps: list[int]
    cuts: list[tuple[np.ndarray, np.ndarray]]
    places: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, encoded: pa.Array) -> "Sequences":
        seq_lengths = pc.binary_length(encoded).to_numpy() // SYMBOL.itemsize
        segment_counts = np.where(
            seq_lengths > LONG_SHARE * seq_lengths.sum(),
            -(-seq_lengths // SEGMENT_SYMBOLS),
            1,
        )
        segment_offsets = lengths_to_offsets(segment_counts)
        segment_lengths = np.full(segment_offsets[-1], SEGMENT_SYMBOLS)
        segment_lengths[segment_offsets[1:] - 1] = (
            seq_lengths - (segment_counts - 1) * SEGMENT_SYMBOLS
        )

        rank = np.argsort(np.argsort(-segment_lengths, kind="stable"))
        next_segments = (
            segment_offsets[:-1][segment_counts > cut] + cut
            for cut in range(1, segment_counts.max())
        )
        cuts = [(rank[next_ids - 1], rank[next_ids]) for next_ids in next_segments]
        step_offsets = lengths_to_offsets(
            len(segment_lengths) - np.cumsum(np.bincount(segment_lengths))[:-1]
        )
        packed_indices = step_offsets[
            positions_in_segments(segment_lengths)
        ] + np.repeat(rank, segment_lengths)
        symbols = np.empty(len(packed_indices), np.intp)
        symbols[packed_indices] = np.frombuffer(b"".join(encoded.to_pylist()), SYMBOL)
        return cls(
            symbols,
            step_offsets.tolist(),
            cuts,
            packed_indices,
            lengths_to_offsets(seq_lengths),
        )


class HiddenMarkov(NamedTuple):
    """HMM parameters, all positive: ``start[i]``, ``transitions[i, j]`` (state i to j) and ``emissions[symbol, i]``."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, sequences: Sequences) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        entries, _ = self._surroundings(sequences)
        _, scales = self._forward(sequences, entries)
        return segment_sums(np.log10(scales[sequences.places, 0]), sequences.bounds)

    def expected_counts(self, sequences: Sequences) -> np.ndarray:
        """Compute the expected counts (E-step), with one column per state.

        The first row holds start counts, followed by transition counts per source state and emission counts per symbol.
        """
        entries, suffix_probs = self._surroundings(sequences)
        posteriors, scales = self._forward(sequences, entries)
        step_offsets = sequences.steps
        transition_weights = np.zeros_like(self.transitions)
        backward = np.ones_like(entries)
        transitions_t = np.ascontiguousarray(self.transitions.T)
        is_first_segment = np.ones(len(entries), bool)
        for prev_ids, next_ids in sequences.cuts:
            end_indices = step_offsets[SEGMENT_SYMBOLS - 1] + prev_ids
            next_probs = suffix_probs[prev_ids]
            next_probs /= (posteriors[end_indices] * (next_probs @ transitions_t)).sum(
                axis=1, keepdims=True
            )
            transition_weights += posteriors[end_indices].T @ next_probs
            backward[prev_ids], is_first_segment[next_ids] = (
                next_probs @ transitions_t,
                False,
            )
            posteriors[end_indices] *= backward[prev_ids]

        for prev_start, start, stop in zip(
            step_offsets[-3::-1], step_offsets[-2::-1], step_offsets[::-1]
        ):
            active_backward = backward[: stop - start]
            next_probs = self.emissions.take(sequences.symbols[start:stop], axis=0)
            next_probs *= active_backward
            next_probs /= scales[start:stop]
            forward = posteriors[prev_start : prev_start + stop - start]
            transition_weights += forward.T @ next_probs
            forward *= np.dot(next_probs, transitions_t, out=active_backward)
        start_counts = posteriors[: step_offsets[1]][is_first_segment].sum(axis=0)
        emission_counts = [
            np.bincount(sequences.symbols, weights, len(self.emissions))
            for weights in posteriors.T
        ]
        return np.vstack(
            [
                start_counts,
                transition_weights * self.transitions,
                np.column_stack(emission_counts),
            ]
        )

    def _forward(
        self, sequences: Sequences, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the scaled forward pass from ``entries``, the initial state distribution of each segment.

        Returns, per symbol, the filtered state distribution and the scaling factor, which is the probability of that
        symbol given the preceding ones.
        """
        forward = self.emissions.take(sequences.symbols, axis=0)
        scales = np.empty((len(forward), 1))
        ones = np.ones((len(self.start), 1))
        previous = None
        for start, stop in pairwise(sequences.steps):
            current = forward[start:stop]
            current *= (
                entries
                if previous is None
                else previous[: stop - start].dot(self.transitions)
            )
            current /= np.dot(current, ones, out=scales[start:stop])
            previous = current
        return forward, scales

    def _surroundings(self, sequences: Sequences) -> tuple[np.ndarray, np.ndarray]:
        """Compute the boundary conditions for the forward and backward passes.

        Returns, per segment, the initial state distribution given the preceding symbols and, up to a scaling factor,
        the likelihood of the subsequent symbols given the first state after the segment.
        """
        entries = np.tile(self.start, (sequences.steps[1], 1))
        suffix_probs = np.ones_like(entries)
        if sequences.cuts:
            segment_ids = np.unique(np.hstack(sequences.cuts))
            matrices = self._segment_matrices(sequences, segment_ids)
            for prev_ids, next_ids in sequences.cuts:
                probs = np.einsum(
                    "ni,ijn->nj",
                    entries[prev_ids],
                    matrices[..., segment_ids.searchsorted(prev_ids)],
                )
                entries[next_ids] = probs / probs.sum(axis=1, keepdims=True)
            for prev_ids, next_ids in reversed(sequences.cuts):
                probs = np.einsum(
                    "ijn,nj->ni",
                    matrices[..., segment_ids.searchsorted(next_ids)],
                    suffix_probs[next_ids],
                )
                suffix_probs[prev_ids] = probs / probs.sum(axis=1, keepdims=True)
        return entries, suffix_probs

    def _segment_matrices(
        self, sequences: Sequences, segment_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the transfer matrix of each given segment, up to a per-segment scaling factor.

        Element ``[i, j, n]`` is the probability of emitting the n-th segment starting from state i and then
        transitioning to state j.
        """
        matrices = np.repeat(
            np.eye(len(self.start))[..., None], len(segment_ids), axis=2
        )
        for step, (start, stop) in enumerate(
            pairwise(sequences.steps[: SEGMENT_SYMBOLS + 1])
        ):
            symbols = sequences.symbols[start + segment_ids[segment_ids < stop - start]]
            active_matrices = matrices[..., : len(symbols)]
            emission_probs = self.emissions.take(symbols, axis=0).T.copy()
            if step % STEPS_PER_RESCALING == 0:
                emission_probs /= active_matrices.sum(axis=(0, 1))
            np.matmul(
                self.transitions.T,
                active_matrices * emission_probs,
                out=active_matrices,
            )
        return matrices


def baum_welch(
    df: DataFrame, symbol_probs: np.ndarray, states: int, passes: int, seed: int = 0
) -> HiddenMarkov:
    """Fit an HMM to the ``symbols`` column, using all rows in every pass.

    ``symbol_probs`` holds the corpus-wide relative frequency of each symbol and must be strictly positive.
    """
    emissions = symbol_probs[:, None] * np.random.default_rng(seed).lognormal(
        sigma=0.3, size=(len(symbol_probs), states)
    )
    transitions = (
        INITIAL_PERSISTENCE * np.eye(states) + (1 - INITIAL_PERSISTENCE) / states
    )
    model = HiddenMarkov(
        np.full(states, 1 / states), transitions, emissions / emissions.sum(axis=0)
    )
    for iteration in range(1, passes + 1):
        log.info("Baum-Welch pass %d of %d", iteration, passes)
        n_start, n_trans, n_emit = np.split(
            aggregate_expected_counts(df, model), [1, 1 + states]
        )
        n_start = n_start[0] + 1
        n_trans = n_trans + 1 / states
        n_emit = n_emit + PRIOR_SYMBOLS * symbol_probs[:, None]
        model = HiddenMarkov(
            n_start / n_start.sum(),
            n_trans / n_trans.sum(axis=1)[:, None],
            n_emit / n_emit.sum(axis=0),
        )
    return model


def aggregate_expected_counts(df: DataFrame, model: HiddenMarkov) -> np.ndarray:
    """Sum `HiddenMarkov.expected_counts` over all sequences.

    Each task emits one table of partial counts, which Spark aggregates by row index.
    """
    state_cols = [f"state_{state}" for state in range(len(model.start))]
    shape = (1 + len(state_cols) + len(model.emissions), len(state_cols))

    def compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(shape)
        for block in iter_blocks(batches, "symbols", SYMBOL_BLOCK_BYTES):
            counts += model.expected_counts(Sequences.of(block["symbols"]))
        row_indices = np.flatnonzero(counts.any(axis=1))
        yield row_indices, *counts[row_indices].T

    schema = ", ".join(
        ["row bigint", *(f"{col_name} double" for col_name in state_cols)]
    )
    row_indices, *sums = (
        map_partitions(df.select("symbols"), compute_partial_counts, schema)
        .groupBy("row")
        .sum(*state_cols)
        .toArrow()
        .columns
    )
    total_counts = np.zeros(shape)
    total_counts[row_indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return total_counts
