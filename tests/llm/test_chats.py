"""Tests for chat formatting. The chat turns defined here are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.llm import samples
from tests.samples import make_df
from tillwind.llm.chats import ChatTemplate, format_chats
from tillwind.llm.corpus import read_corpus_table
from tillwind.llm.queries import maximal_chats
from tillwind.session import default_settings

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_turns(chats: dict[int, list[tuple]]):
    rows = [
        (conv_id, 5 * i + conv_id % 3, *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    random.Random(0).shuffle(rows)
    return make_df(TURNS_SCHEMA, *rows)


def brute_force_format_chats(chats: dict[int, list[tuple]]) -> list[tuple]:
    return [
        (
            conv_id,
            "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in chat),
        )
        for conv_id, chat in sorted(chats.items())
        if not any(
            other[: len(chat)] == chat
            and (len(other) > len(chat) or other_id < conv_id)
            for other_id, other in chats.items()
        )
    ]


def test_random_chat_trees_match_brute_force_with_and_without_splitting():
    rng = random.Random(1)
    turns = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = {n: rng.choices(turns, k=rng.randint(1, 5)) for n in range(200)}
    expected = brute_force_format_chats(chats)
    assert collect_rows(format_chats(make_turns(chats)), "conv_id", "text") == expected
    reassembled = {}
    parts_df = format_chats(make_turns(chats), part_turns=2)
    for conv_id, _, text in collect_rows(parts_df, "conv_id", "part", "text"):
        reassembled[conv_id] = reassembled.get(conv_id, "") + text
    assert list(reassembled.items()) == expected and len(expected) < 100


@pytest.mark.parametrize(
    "numbers", [[None] * 250, [7] * 250, range(0, 250 * 10**9, 10**9)]
)
def test_splits_by_turn_count_regardless_of_turn_numbers(spark, numbers):
    long_chat = [(1, number, "user", f"turn {i}") for i, number in enumerate(numbers)]
    duplicate_chat = [(2, *turn) for _, *turn in long_chat]
    turns_df = make_df(TURNS_SCHEMA, *long_chat * 2, *duplicate_chat)
    template = ChatTemplate("", ":", ";")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        parts = collect_rows(
            format_chats(turns_df, template, 100), "conv_id", "part", "n_turns", "text"
        )
    assert [part[:3] for part in parts] == [(1, 0, 100), (1, 1, 100), (1, 2, 50)]
    sorted_turns = (
        make_df(TURNS_SCHEMA, *long_chat)
        .orderBy("turn", F.xxhash64("role", "text"))
        .collect()
    )
    assert "".join(part[3] for part in parts) == "".join(
        f"user:{row.text};" for row in sorted_turns
    )


def test_spans_cover_trained_turns_regardless_of_content():
    chat = [
        ("system", "😀"),
        ("bot", "é [end]"),
        ("user", "bot: hi"),
        ("bot", "x" * 2_000_000),
    ]
    (row,) = format_chats(
        make_turns({1: chat}), ChatTemplate("", ": ", "[end]", "bot")
    ).collect()
    spans = [row.text[start:end] for start, end in row.trained_spans]
    assert spans == [text + "[end]" for role, text in chat if role == "bot"]


def test_handles_nulls_ties_and_duplicate_rows():
    rows = [(1, 0, "assistant", "b"), (1, 0, "user", "a"), (1, None, None, None)] * 2
    rows += [(2, 7, "unknown", ""), (None, 0, "user", "c"), (None, 1, "user", "c")]
    turns_df = samples.with_clashing_columns(
        make_df(TURNS_SCHEMA, *rows), "n_turns", "turns"
    )
    result_df = format_chats(turns_df, ChatTemplate("", ":", ";"))
    assert collect_rows(result_df, "conv_id", "part", "n_turns", "text") == [
        (None, 0, 2, "user:c;user:c;"),
        (1, 0, 3, "unknown:;user:a;assistant:b;"),
    ]


def test_empty_input_returns_no_rows():
    assert format_chats(make_df(TURNS_SCHEMA)).collect() == []


def test_query_renders_all_maximal_conversations(spark, sample_data):
    chats = {}
    for conv_id, _, *turn in collect_rows(
        read_corpus_table(spark, sample_data, "conversations")
    ):
        chats.setdefault(conv_id, []).append(turn)
    assert collect_rows(
        maximal_chats(spark, sample_data), "conv_id", "text"
    ) == brute_force_format_chats(chats)
