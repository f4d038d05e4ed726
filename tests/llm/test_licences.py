"""Tests for the suffix automaton and licence scan against brute force. Texts and copyright holders are synthetic."""

import random
import re

import pytest

from markloom.llm.licence_templates import BASE_PHRASES, NOTICE_TEXTS, Template
from markloom.llm.licences import scan_licences
from markloom.llm.queries import licence_findings
from markloom.llm.suffix_automaton import SuffixAutomaton
from tests.comparison import assert_same_rows
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_prose,
)


def _find_occurrences(pattern, sequence):
    return [
        pos
        for pos in range(len(sequence) - len(pattern) + 1)
        if sequence[pos : pos + len(pattern)] == pattern
    ]


def test_matching_statistics_and_maximal_matches_agree_with_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        templates = [
            rng.choices(range(3), k=rng.randint(1, 9)) for _ in range(rng.randint(1, 4))
        ]
        text, automaton = rng.choices(range(4), k=25), SuffixAutomaton(templates)

        def get_longest_match_length(template, stop):
            return max(
                length
                for length in range(stop + 1)
                if _find_occurrences(text[stop - length : stop], template)
            )

        expected_lengths = [
            max(get_longest_match_length(template, stop) for template in templates)
            for stop in range(1, 26)
        ]
        assert [
            length for _, length in automaton.matching_statistics(text)
        ] == expected_lengths
        expected_matches = {
            (template_id, stop - length, pos): length
            for template_id, template in enumerate(templates)
            for stop in range(1, 26)
            if (length := get_longest_match_length(template, stop)) >= 2
            for pos in _find_occurrences(text[stop - length : stop], template)
        }
        assert {
            match[:3]: match.length for match in automaton.maximal_matches(text, 2)
        } == expected_matches


def test_reports_all_base_phrase_occurrences(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "Under the MIT",
        "license",
        "LICENSE,",
        "Apache",
        "version 2.0",
        "version 20",
        "CC-BY",
        "nc",
        "é",
        "_",
    ]
    texts = [
        rng.choice([" ", "\n* "]).join(rng.choices(fragments, k=rng.randrange(60)))
        for _ in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "under the mit",
        "license",
        "cc by ncé",
        generate_prose(rng, 30_000) + " cc by nc",
    ]
    texts += NOTICE_TEXTS.values()
    rows = [*enumerate(texts), (0, texts[0]), (None, "cc by nc")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    expected = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        occurrences = {
            phrase.label: _find_occurrences(phrase.text.split(), words)
            for phrase in BASE_PHRASES
        }
        positions = sum(occurrences.values(), [])
        labels = ",".join(sorted(filter(occurrences.get, occurrences)))
        expected.append(
            (
                doc_id,
                len(words),
                len(positions),
                min(positions, default=None),
                max(positions, default=None),
                labels,
            )
        )
    findings = licence_findings(spark, str(tmp_path)).collect()
    assert_same_rows([row[:6] for row in findings], expected)
    for row in findings:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score == 1 or not row.n_base)


def test_detects_edited_notices_and_distinguishes_variants(spark):
    edited_notice = (
        NOTICE_TEXTS["bsd-3-clause"]
        .replace("the copyright holder", "Doe & Roe Ltd")
        .replace("\n", "\n// ")
    )
    edited_notice = edited_notice.replace(
        "Redistributions of", "1. Redistributions of"
    ).replace("Neither", "3. Neither")
    mit_words = NOTICE_TEXTS["mit"].split()
    cases = [
        *((text, [label]) for label, text in NOTICE_TEXTS.items()),
        (edited_notice, ["bsd-3-clause"]),
        (
            NOTICE_TEXTS["isc"] + "All rights reserved." + NOTICE_TEXTS["gpl-2"],
            ["all-rights-reserved", "gpl-2", "isc"],
        ),
        (" ".join(mit_words[45:] + mit_words[:45]), []),
        (
            " ".join(
                [*mit_words[:45], generate_prose(random.Random(1), 50), *mit_words[45:]]
            ),
            [],
        ),
    ]
    scanned = sorted(
        scan_licences(documents(spark, enumerate(text for text, _ in cases))).collect()
    )
    assert [row.labels for row in scanned] == [labels for _, labels in cases]
    (span,) = scanned[-4].spans
    assert (span.first_word, span.stop_word) == (
        0,
        scanned[-4].n_words,
    ) and 0.9 < span.coverage < 1
    assert scanned[-1].score == pytest.approx(0.5, abs=0.05)


def test_supports_short_and_overlapping_custom_templates(spark):
    templates = [Template("twice", "ha ha"), Template("once", "HA")]
    (row,) = scan_licences(documents(spark, [(1, "ha, ha, ha")]), templates).collect()
    matches = sorted((span.label, span.first_word) for span in row.spans)
    assert matches == [
        ("once", 0),
        ("once", 1),
        ("once", 2),
        ("twice", 0),
        ("twice", 1),
    ]
    assert scan_licences(documents(spark, [])).collect() == []
