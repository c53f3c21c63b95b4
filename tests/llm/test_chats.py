"""Tests for chat rendering and prefix deduplication. All conversation turns are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from shelfwork.llm import queries
from shelfwork.llm.chats import format_chats
from tests.llm.corpus import sample, with_conflicting_columns
from tests.support import assert_rows, sample_dir


def table(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def find_maximal_chats(rows) -> dict[int, tuple[int, str]]:
    """Drop duplicate and prefix chats by pairwise comparison; return (copy count, text) by ID."""
    chats = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        chats[conv_id].append(f"<|im_start|>{role}\n{text}<|im_end|>\n")
    maximal_chats = {}
    for conv_id, chat in chats.items():
        prefix_matches = [
            other_id for other_id, turns in chats.items() if turns[: len(chat)] == chat
        ]
        if all(
            chats[other_id] == chat and other_id >= conv_id
            for other_id in prefix_matches
        ):
            maximal_chats[conv_id] = (len(prefix_matches), "".join(chat))
    return maximal_chats


def assert_rendered(rendered, chats: dict[int, tuple[int, str]]) -> None:
    expected = [(conv_id, 0, *chat) for conv_id, chat in chats.items()]
    assert_rows(rendered.select("conv_id", "part", "n_copies", "text"), expected)


@pytest.mark.parametrize("block_turns", [1024, 3])
def test_deduplicates_snapshots_regardless_of_turn_numbering(spark, large, block_turns):
    rng = random.Random(0)
    rows = [
        (conv_id, turn, rng.choice(["user"] * 9 + ["tool"]), rng.choice("aaab"))
        for conv_id in range(300)
        for turn in sorted(rng.sample(range(-4, 12), rng.randint(1, 6)))
    ]
    rendered = format_chats(table(spark, rows + rows[::5]), block_turns=block_turns)
    assert_rendered(rendered, find_maximal_chats(rows))


def test_sample_conversations_match_reference(spark):
    expected = find_maximal_chats(
        sample(spark, "conversations", "conv_id", "turn", "role", "text")
    )
    assert_rendered(queries.rendered_chats(spark, sample_dir("sf0.001")), expected)


def test_renders_edge_case_turns_and_marks_assistant_spans(spark):
    rows = [
        (1, 0, None, "\U0001f4da<|im_end|>"),
        (1, 1, "assistant", "é" * 500_000),
        (1, 2, "user", "tie"),
        (1, 2, "user", "eit"),
        (1, None, "assistant", None),
        (None, 0, "user", "lost"),
    ]
    (chat,) = format_chats(table(spark, rows)).collect()
    assert chat[:4] == (1, 0, 5, 1)
    assert chat.text.startswith(
        "<|im_start|>unknown\n\U0001f4da< |im_end|><|im_end|>\n"
    )
    responses = [chat.text[start:end] for start, end in chat.trained_spans]
    assert responses == ["é" * 500_000 + "<|im_end|>", "<|im_end|>"]


def test_splits_long_conversation_into_bounded_parts(spark):
    turns = spark.range(2 * 20_480 - 1).selectExpr(
        "id % 2 AS conv_id",
        "id DIV 2 AS turn",
        "'user' AS role",
        "string(id DIV 2) AS text",
    )
    parts = format_chats(turns, part_turns=1024).select("conv_id", "part", "n_turns")
    assert_rows(parts, [(0, part, 1024) for part in range(20)])


@pytest.mark.parametrize("stride", [1, 1000, 10**12])
def test_splits_after_assistant_turns_regardless_of_turn_numbering(spark, stride):
    roles = {"u": "user", "t": "tool", "a": "assistant"}
    parts = ["uautaa", "uta", "uua", "aaaaaaa"]
    rows = [
        (1, i * stride, roles[letter], letter)
        for i, letter in enumerate("".join(parts))
    ]
    rendered = format_chats(table(spark, rows), part_turns=4).orderBy("part").collect()
    assert ["".join(re.findall(r"\n(.)<", row.text)) for row in rendered] == parts
