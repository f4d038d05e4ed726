"""Tests for detecting benchmark items, verbatim or with substituted values. All questions and documents are synthetic."""

import random

import pyarrow as pa

from markloom.llm import decontamination
from markloom.llm.corpus import SCHEMAS
from markloom.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from markloom.llm.templates import canonicalise
from markloom.workspace import literal_table
from tests.comparison import assert_same_rows
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = "{} walks {} {} to the market with {}. Then {} runs {} {} home without {}. How far has {} gone in total?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ada", "Tom", 12, "miles", "Ada", "Tom"
)


def _make_benchmark_df(spark, rows):
    return with_conflicting_columns(literal_table(spark, rows, SCHEMAS["benchmark"]))


def test_canonicalises_numbers_names_and_units_to_typed_slots():
    texts = [
        "The box of Mary Ann weighs 1,250.5 kg.",
        "the box of “Éva” weighs twenty-one POUNDS",
        "The box of 7 weighs 7 kg",
    ]
    first, second, third = (canonicalise(pa.array([text]))[1] for text in texts)
    assert (first.values != 0).tolist() == [
        False,
        False,
        False,
        True,
        False,
        True,
        True,
    ]
    assert first.hashes.tolist() == second.hashes.tolist() != third.hashes.tolist()
    assert (
        third.values[3] == third.values[5] != first.values[5]
        and third.values[6] == first.values[6]
    )


def test_flags_contaminated_docs_without_false_positives(spark):
    rng = random.Random(1)
    leaks = {
        1: (f"{generate_prose(rng, 40_000)} {BENCHMARK_ITEM}", 1, 7, True),
        2: (BENCHMARK_ITEM.upper().replace(" ", " ,\n"), 1, 7, True),
        3: (
            QUESTION_TEMPLATE.format(
                "Mary Ann", "4.5", "km", "Bo", "Mary Ann", "ten", "km", "Bo", "Mary Ann"
            ),
            1,
            7,
            False,
        ),
        4: ("so why is the sky blue? " + BENCHMARK_ITEM, 2, 5, True),
    }
    clean_texts = [
        QUESTION_TEMPLATE.format(
            "Cy", 3, "miles", "Di", "Ed", 12, "hours", "Flo", "Gus"
        ),
        QUESTION_TEMPLATE.format("Cy", 3, "miles", "Cy", "Cy", 3, "miles", "Cy", "Cy"),
        " ".join(BENCHMARK_ITEM.split()[:9]),
        " ".join(reversed(BENCHMARK_ITEM.split())),
        "why is the sky grey? yes",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *((doc_id, leak[0]) for doc_id, leak in leaks.items()),
        *enumerate(clean_texts, 10),
        (None, BENCHMARK_ITEM),
    ]
    docs_df = documents(spark, [*rows, rows[1]])
    items = [
        (8, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (5, "Why is the sky blue?"),
        (6, "yes"),
        (None, None),
    ]
    benchmark_df = _make_benchmark_df(spark, items)

    expected = [
        (doc_id, True, count, item_id, 1.0, verbatim)
        for doc_id, (_, count, item_id, verbatim) in leaks.items()
    ]
    expected += [
        expected[1],
        *((doc_id, False, 0, None, None, None) for doc_id, _ in rows[4:]),
    ]
    assert_same_rows(flag_contaminated(docs_df, benchmark_df).collect(), expected)
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    assert_same_rows(decontaminated_df.select("doc_id", "text").collect(), rows[4:])


def test_coverage_matches_brute_force_with_saturated_bitmap(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", 64)
    rng = random.Random(2)

    def generate_words(count):
        return generate_prose(rng, count).lower().replace(".", "").split()

    items = [generate_words(rng.randint(8, 50)) for _ in range(15)]
    texts = []
    for _ in range(150):
        fragments = [
            item[rng.randrange(5) :][: rng.randint(5, 30)]
            for item in rng.choices(items, k=3)
        ]
        texts.append(
            [word for fragment in fragments for word in fragment + generate_words(5)]
        )

    expected = []
    for doc_id, text in enumerate(texts):
        ngrams = {tuple(text[pos : pos + 8]) for pos in range(len(text))}
        for item_id, item in enumerate(items):
            match_starts = [
                pos
                for pos in range(len(item) - 7)
                if tuple(item[pos : pos + 8]) in ngrams
            ]
            num_covered = len(
                {pos + offset for pos in match_starts for offset in range(8)}
            )
            if num_covered >= min(13, len(item) / 2):
                expected.append((doc_id, item_id, num_covered / len(item), True))
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = _make_benchmark_df(spark, enumerate(map(" ".join, items)))
    assert_same_rows(find_leaks(docs_df, benchmark_df).collect(), expected)


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    assert (
        find_leaks(
            documents(spark, [(1, BENCHMARK_ITEM)]), _make_benchmark_df(spark, [])
        ).collect()
        == []
    )
    assert (
        flag_contaminated(
            documents(spark, []), _make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
