"""Check vectorized tokenization and hashing against plain Python reference implementations."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from markloom.llm.blocks import slice_by_size
from markloom.llm.shingles import build_shingle_sets
from markloom.llm.words import (
    WHITESPACE_AND_PUNCTUATION,
    hash_strings,
    split_words,
    count_values_by_group,
)
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, lower_ascii, words_of

TEXTS = st.lists(st.none() | st.text("aAbÉé\0 \n\t,_1", max_size=40), max_size=6)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(TEXTS)
@example(EDGE_CASE_TEXTS)
@example(["aaaaaaaabbbbbbbbcccccccc aaaaaaaaccccccccbbbbbbbb aaaaaaaa aaaaaaaa\0"])
def test_split_words_matches_reference_and_hashes_without_collisions(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        (doc_index, word.encode())
        for doc_index, text in enumerate(texts)
        for word in words_of(text)
    ]
    assert list(zip(words.owners, words.spelled().to_pylist())) == expected
    assert len(set(words.hashes())) == len({word for _, word in expected})
    assert words.hashes().tolist() == hash_strings(words.spelled()).tolist()


@hypothesis_settings
@given(TEXTS)
def test_split_words_supports_punctuation_delimiters(texts):
    expected = [
        word
        for text in texts
        for word in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    ]
    words = split_words(pa.array(texts, pa.string()), WHITESPACE_AND_PUNCTUATION)
    assert words.spelled().cast(pa.string()).to_pylist() == expected


@hypothesis_settings
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_and_digest_equality_match_reference(texts, width):
    expected = [
        frozenset(
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        )
        for words in map(words_of, texts)
    ]
    shingle_sets = build_shingle_sets(pa.array(texts, pa.string()), width)
    assert shingle_sets.sizes.tolist() == list(map(len, expected))
    assert (
        len(set(zip(expected, shingle_sets.digests())))
        == len(set(expected))
        == len(set(shingle_sets.digests()))
    )


def test_counts_values_by_group():
    values, group_ids = np.random.default_rng(0).integers([[9], [700]], size=(2, 5_000))
    distinct, distinct_group_ids, counts = count_values_by_group(values, group_ids)
    assert list(zip(zip(distinct_group_ids, distinct), counts)) == sorted(
        Counter(zip(group_ids, values)).items()
    )


def test_slice_includes_row_that_reaches_size_limit():
    assert slice_by_size(np.array([4, 4, 4, 50, 0, 1]), 10) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert slice_by_size(np.array([], int), 10) == []
