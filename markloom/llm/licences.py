"""Licence detection using a suffix automaton built from all templates.

Each text is scanned once, regardless of the number of templates, to compute its matching statistics: the longest word
sequence ending at each position that also occurs in a template. Long matches that appear in the same order in the
text and the template are chained into a span, so a notice is detected despite inserted names, numbering or comments.
"""

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort

from markloom.llm.blocks import Columns, map_text_blocks
from markloom.llm.corpus import select_texts
from markloom.llm.licence_templates import LICENCE_TEMPLATES, Template
from markloom.llm.suffix_automaton import Match, SuffixAutomaton
from markloom.llm.words import WHITESPACE_AND_PUNCTUATION, split_words

_SPAN_SCHEMA = "template int, label string, first_word bigint, stop_word bigint, covered bigint, coverage double"


class MatchChain(NamedTuple):
    """Chained matches spanning words [``start``, ``stop``) of a text and matching ``covered`` words of one template."""

    covered: int
    start: int
    stop: int
    template: int
    template_stop: int


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = LICENCE_TEMPLATES,
    min_match_length: int = 3,
    max_gap: int = 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, licence ``spans``, their sorted distinct ``labels`` and ``score`` for each row.

    Each span has a ``template`` (index into ``templates``), ``label``, ``first_word`` and ``stop_word`` (zero-based),
    and the count (``covered``) and fraction (``coverage``) of template words matched. Matches of at least
    ``min_match_length`` words are chained across gaps of up to ``max_gap`` words. Templates that require full coverage
    must match without gaps, and every occurrence is a span. Where other spans overlap, only the best match is kept.
    ``score`` is the highest coverage of any span or of any notice match below its coverage threshold.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Null text is treated as empty:
    it has no spans and scores 0. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    scanner = LicenceScanner(templates, min_match_length, max_gap)
    schema = f"doc_id bigint, n_words bigint, spans array<struct<{_SPAN_SCHEMA}>>, score double"
    scanned = map_text_blocks(
        select_texts(docs),
        lambda block: (block["doc_id"], *scanner.scan(block["text"])),
        schema,
    )
    labels = array_sort(array_distinct("spans.label")).alias("labels")
    return scanned.select("doc_id", "n_words", "spans", labels, "score")


class LicenceScanner:
    """A matcher over precompiled licence templates, shipped to every task."""

    def __init__(
        self, templates: Sequence[Template], min_match_length: int, max_gap: int
    ) -> None:
        words = split_words(
            pa.array([template.text for template in templates], pa.string()),
            WHITESPACE_AND_PUNCTUATION,
        )
        if min_match_length < 1 or not words.counts.all():
            raise ValueError("Every template and every run needs at least one word.")
        encoded = words.spelled().dictionary_encode()
        self._templates = templates
        self._sizes = words.counts.tolist()
        self._vocabulary = encoded.dictionary
        self._min_run = min_match_length
        self._max_gap = max_gap
        self._shortest_match = min([min_match_length, *self._sizes])
        tokens = np.split(encoded.indices.to_numpy(), words.bounds[1:-1])
        self._automaton = SuffixAutomaton([sequence.tolist() for sequence in tokens])

    def scan(self, texts: pa.Array) -> Columns:
        """Return the word count, spans and score of each text."""
        words = split_words(texts, WHITESPACE_AND_PUNCTUATION)
        tokens = pc.index_in(words.spelled(), self._vocabulary).fill_null(-1).to_numpy()
        text_indices = words.owners
        matches_by_text = defaultdict(list)
        for start, stop in _find_candidate_spans(
            tokens, text_indices, self._shortest_match
        ):
            text_index = text_indices[start]
            offset = start - int(words.bounds[text_index])
            if matches := self._automaton.maximal_matches(
                tokens[start:stop].tolist(), self._shortest_match, offset
            ):
                matches_by_text[text_index] += matches

        spans = [[] for _ in range(len(texts))]
        scores = np.zeros(len(texts))
        for text_index, matches in matches_by_text.items():
            accepted, scores[text_index] = self._judge(matches)
            spans[text_index] = [
                self._as_span(chain)
                for chain in sorted(accepted, key=lambda chain: chain[1:])
            ]
        return words.counts, spans, scores

    def _judge(self, matches: list[Match]) -> tuple[list[MatchChain], float]:
        """Return the chains accepted as spans, and the text's score."""
        accepted, notices = [], []
        for template, group in groupby(
            sorted(matches), key=lambda match: match.template
        ):
            if self._templates[template].min_coverage >= 1:
                accepted += [
                    _start_chain(match)
                    for match in group
                    if match.length == self._sizes[template]
                ]
            else:
                notices += _chain_matches(
                    [match for match in group if match.length >= self._min_run],
                    self._max_gap,
                )
        score = max(map(self._coverage, accepted + notices), default=0.0)

        eligible = [
            chain
            for chain in notices
            if self._coverage(chain) >= self._templates[chain.template].min_coverage
        ]
        span_mask = np.zeros(max((chain.stop for chain in eligible), default=0), bool)
        # Rank by matched minus missing words, so a longer licence variant wins only if its extra words mostly match.
        for chain in sorted(
            eligible,
            key=lambda chain: (
                self._sizes[chain.template] - 2 * chain.covered,
                chain[1:],
            ),
        ):
            if not span_mask[chain.start : chain.stop].any():
                span_mask[chain.start : chain.stop] = True
                accepted.append(chain)
        return accepted, score

    def _coverage(self, chain: MatchChain) -> float:
        return chain.covered / self._sizes[chain.template]

    def _as_span(self, chain: MatchChain) -> tuple:
        label = self._templates[chain.template].label
        return (
            chain.template,
            label,
            chain.start,
            chain.stop,
            chain.covered,
            self._coverage(chain),
        )


def _find_candidate_spans(
    tokens: np.ndarray, text_indices: np.ndarray, min_length: int
) -> list[list[int]]:
    """Return the start and stop of each run of at least ``min_length`` in-vocabulary tokens within a text.

    Out-of-vocabulary tokens reset the automaton, so no match can cross one.
    """
    in_vocab = tokens >= 0
    continues_run = np.zeros(len(tokens) + 1, bool)
    continues_run[1:-1] = (
        in_vocab[1:] & in_vocab[:-1] & (text_indices[1:] == text_indices[:-1])
    )
    starts = np.flatnonzero(in_vocab & ~continues_run[:-1])
    stops = np.flatnonzero(in_vocab & ~continues_run[1:]) + 1
    return np.column_stack([starts, stops])[stops - starts >= min_length].tolist()


def _chain_matches(matches: list[Match], max_gap: int) -> Iterator[MatchChain]:
    """Yield the highest-coverage chain ending at each match. Expects one template's matches in text order."""
    active_chains: deque[MatchChain] = deque()
    for match in matches:
        while active_chains and active_chains[0].stop + max_gap < match.start:
            active_chains.popleft()
        best = singleton = _start_chain(match)
        for chain in active_chains:
            overlap = max(
                0, chain.stop - match.start, chain.template_stop - match.template_start
            )
            if overlap < match.length and match.start - chain.stop <= max_gap:
                best = max(
                    best,
                    singleton._replace(
                        covered=chain.covered + match.length - overlap,
                        start=chain.start,
                    ),
                )
        active_chains.append(best)
        yield best


def _start_chain(match: Match) -> MatchChain:
    template, start, template_start, length = match
    return MatchChain(length, start, start + length, template, template_start + length)
