"""All conversations in these tests are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from leafmill.llm.chats import PLAIN, format_chats, deduplicate_conversations
from tests.llm.corpus import sorted_rows, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_prefix_and_exact_deduplication_matches_brute_force(spark, as_if_large):
    rng = random.Random(0)
    chats = [
        tuple((rng.choice("ua"), rng.choice("xxxy")) for _ in range(rng.randint(1, 7)))
        for _ in range(150)
    ]
    rows = [
        (conv_id, turn * (1 + conv_id % 2), *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    maximal_chats = {
        chat
        for chat in chats
        if not any(other != chat == other[: len(chat)] for other in chats)
    }
    expected = sorted_rows(
        (chats.index(chat), chats.count(chat)) for chat in maximal_chats
    )
    assert (
        sorted_rows(deduplicate_conversations(table(spark, rows, TURNS_SCHEMA)))
        == expected
    )


def test_trained_spans_cover_assistant_turns(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Olá 😀"),
        ("assistant", "Hello."),
        ("user", "Bye"),
        ("assistant", ""),
    ]
    rows = [
        (num_turns, turn, *message)
        for num_turns in (2, 3, 5)
        for turn, message in enumerate(messages[:num_turns])
    ]
    (chat,) = format_chats(table(spark, rows, TURNS_SCHEMA)).collect()
    assert (chat.conv_id, chat.part, chat.n_turns, chat.n_copies) == (5, 0, 5, 1)
    assert chat.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
    )
    assert [chat.text[start:end] for start, end in chat.trained_spans] == [
        "Hello.<|im_end|>\n",
        "<|im_end|>\n",
    ]


def test_formats_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = [
        (None, 0, "user", "belongs nowhere"),
        *[(1, 0, "user", "twice")] * 2,
        (1, None, "user", "unnumbered"),
        (1, 7, None, None),
        *[
            (conv_id, 0, "user", text)
            for conv_id in (2, 3)
            for text in ("tie one", "tie two")
        ],
        (4, -3, "user", long_text),
        (5, 0, "a", "b:c"),
        (6, 0, "a:b", "c"),
    ]
    turns = table(spark, rows, TURNS_SCHEMA).withColumns(
        {name: F.lit(1) for name in ("part", "digest", "position", "end")}
    )
    actual = {
        chat.conv_id: (chat.n_copies, chat.text)
        for chat in format_chats(turns, PLAIN).collect()
    }
    num_copies, tied_text = actual.pop(2)
    assert num_copies == 2 and sorted(tied_text.split("\n\n")) == [
        "",
        "user: tie one",
        "user: tie two",
    ]
    assert actual == {
        1: (1, "user: twice\n\nunknown: \n\nuser: unnumbered\n\n"),
        4: (1, f"user: {long_text}\n\n"),
        5: (1, "a: b:c\n\n"),
        6: (1, "a:b: c\n\n"),
    }


def test_splits_long_conversation_without_losing_turns(spark):
    rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id, num_turns in ((1, 130), (2, 250))
        for turn in range(num_turns)
    ]
    parts = (
        format_chats(table(spark, rows, TURNS_SCHEMA), PLAIN, turns_per_part=100)
        .orderBy("part")
        .collect()
    )
    assert [(part.conv_id, part.part, part.n_turns) for part in parts] == [
        (2, 0, 100),
        (2, 1, 100),
        (2, 2, 50),
    ]
    assert "".join(part.text for part in parts) == "".join(
        f"user: {turn}\n\n" for turn in range(250)
    )


def test_part_size_is_bounded_when_many_chats_share_an_id(spark, as_if_large):
    rows = [(0, i % 2, "user", str(i)) for i in range(250)]
    parts = (
        format_chats(table(spark, rows, TURNS_SCHEMA), PLAIN, turns_per_part=100)
        .orderBy("part")
        .collect()
    )
    assert [part.n_turns for part in parts] == [100, 100, 50]
    message_ids = [int(word) for part in parts for word in part.text.split()[1::2]]
    assert sorted(message_ids[:125]) == list(range(0, 250, 2)) and sorted(
        message_ids[125:]
    ) == list(range(1, 250, 2))


def test_part_size_does_not_affect_deduplication_or_text(spark):
    rng = random.Random(1)
    chats = [
        [(turn // 2, "user", rng.choice("xxxy")) for turn in range(rng.randint(1, 9))]
        for _ in range(60)
    ]
    # Duplicate rows make some short conversations look long, so they are split differently from their copies and prefixes.
    rows = [
        (conv_id, *message)
        for conv_id, chat in enumerate(chats)
        for message in chat * (1 + conv_id % 3)
    ]
    turns = table(spark, rows, TURNS_SCHEMA)
    unsplit = {
        chat.conv_id: (chat.n_copies, chat.text)
        for chat in format_chats(turns, PLAIN).collect()
    }
    reassembled = {}
    for part in format_chats(turns, PLAIN, turns_per_part=3).orderBy("part").collect():
        assert part.n_turns <= 3
        reassembled[part.conv_id] = (
            part.n_copies,
            reassembled.get(part.conv_id, (0, ""))[1] + part.text,
        )
    assert reassembled == unsplit and 1 < len(unsplit) < len(chats)


def test_rejects_zero_turns_per_part(spark):
    with pytest.raises(ValueError, match="at least one turn"):
        format_chats(table(spark, [], TURNS_SCHEMA), turns_per_part=0)


def test_empty_input_returns_no_rows(spark):
    assert format_chats(table(spark, [], TURNS_SCHEMA)).isEmpty()
