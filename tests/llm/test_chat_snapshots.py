"""Tests for deduplicating and rendering conversation snapshots. All chat turns are synthetic."""

import random

import pytest

from markloom.llm.chat_snapshots import ChatTemplate, render_maximal_conversations
from markloom.llm.corpus import SCHEMAS
from markloom.operators import ranking
from markloom.workspace import literal_table
from tests.llm.made_up_corpus import with_conflicting_columns

MINIMAL_TEMPLATE = ChatTemplate("[", "]", ";", "bot", "?")


def _make_turns_df(spark, rows):
    return with_conflicting_columns(
        literal_table(spark, rows, SCHEMAS["conversations"])
    )


def test_renders_conversation_once_with_assistant_loss_spans(spark):
    chat = [
        ("user", "Hi \N{GRINNING FACE}"),
        ("assistant", "Hello"),
        ("user", "Bye"),
        ("assistant", ""),
    ]
    snapshots = [
        (length, turn, *chat[turn]) for length in range(1, 5) for turn in range(length)
    ]
    (row,) = render_maximal_conversations(_make_turns_df(spark, snapshots)).collect()
    assert row[:4] == (4, 0, 4, 1)
    assert row.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in chat
    )
    assert [row.text[start:stop] for start, stop in row.loss_spans] == [
        "Hello<|im_end|>\n",
        "<|im_end|>\n",
    ]


@pytest.mark.parametrize("sliced", [False, True])
def test_keeps_exactly_the_maximal_conversations(
    spark, as_on_a_cluster, monkeypatch, sliced
):
    if sliced:
        monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 20)
    rng = random.Random(1)
    messages = [("me", "a"), ("me", "b"), ("bot", "a"), ("m", "ea")]
    chats = [rng.choices(messages, k=rng.randint(1, 4)) for _ in range(300)]
    long_chat = rng.choices(messages, k=500)
    chats += [long_chat[:333], long_chat, long_chat]
    rows = [
        (conv_id, 7 * turn - conv_id, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]

    expected = {
        (conv_id, len(chat), chats.count(chat)): "".join(
            f"[{role}]{text};" for role, text in chat
        )
        for conv_id, chat in enumerate(chats)
        if chats.index(chat) == conv_id
        and not any(other[: len(chat)] == chat != other for other in chats)
    }
    actual = {}
    for row in sorted(
        render_maximal_conversations(
            _make_turns_df(spark, rng.sample(rows, len(rows))), MINIMAL_TEMPLATE, 64
        ).collect()
    ):
        assert row.text.count(";") <= 64
        key = row.conv_id, row.n_turns, row.n_copies
        actual[key] = actual.get(key, "") + row.text
    assert actual == expected


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "y" * 500_000
    rows = [
        *[
            (1, 0, None, None),
            (1, None, "me", "last"),
            (1, 1, "me", "tie"),
            (1, 1, "bot", "tie"),
        ]
        * 2,
        (2, 5, "?", ""),
        (3, 0, "me", long_text),
        (4, 0, "me", long_text + "z"),
        (None, 0, "me", "lost"),
    ]
    assert dict(
        render_maximal_conversations(_make_turns_df(spark, rows), MINIMAL_TEMPLATE)
        .select("conv_id", "text")
        .collect()
    ) == {
        1: "[?];[bot]tie;[me]tie;[me]last;",
        3: f"[me]{long_text};",
        4: f"[me]{long_text}z;",
    }
    assert render_maximal_conversations(_make_turns_df(spark, [])).collect() == []
