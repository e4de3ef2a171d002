"""Tests for chat windows on synthetic turns: lossless round trip, token budget, history and loss masking."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col, length

from hirelake.llm.chat import (
    TURN_TOKENS,
    build_chat_windows,
    extract_loss_texts,
    parse_new_turns,
)
from hirelake.llm.corpus import TABLES
from hirelake.llm.queries import conversation_windows
from tests.helpers import collect_rows, read_stored_rows
from tests.llm.samples import create_test_df

FRAGMENTS = (
    "<turn>",
    "</turn>\n",
    "<text>",
    "<\\turn>",
    "<\\\\/turn>",
    "<",
    "\\",
    "turn>",
    "\n",
    "😀",
    "$1",
    "word ",
)


def collect_windows_by_conversation(windows_df):
    parsed_columns = {
        "new": parse_new_turns("text", col("n_repeated")),
        "learnt": extract_loss_texts("text", "loss_spans"),
    }
    sorted_rows = collect_rows(
        windows_df.withColumns(parsed_columns).orderBy("conv_id", "window_no")
    )
    return {
        conv_id: list(rows)
        for conv_id, rows in groupby(sorted_rows, lambda row: row["conv_id"])
    }


def assert_round_trip(conversations, rows):
    assert set(conversations) == {row[0] for row in rows}
    for conv_id, windows in conversations.items():
        sortable_turns = [
            (turn is None, turn or 0, role or "", text or "")
            for id_, turn, role, text in rows
            if id_ == conv_id
        ]
        expected_turns = [(role, text) for _, _, role, text in sorted(sortable_turns)]
        assert [window["window_no"] for window in windows] == list(range(len(windows)))
        assert [
            (turn["role"], turn["text"]) for window in windows for turn in window["new"]
        ] == expected_turns
        loss_texts = [text for window in windows for text in window["learnt"]]
        assert loss_texts == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_later_window_repeats_system_turn_and_history_with_loss_masked(spark):
    messages = [
        ("system", "S"),
        ("user", "aaaaaaa"),
        ("assistant", "b"),
        ("user", "c"),
        ("assistant", "dd"),
    ]
    turns_df = create_test_df(
        spark,
        TABLES["conversations"],
        [(1, turn_no, *turn) for turn_no, turn in enumerate(messages)],
    )
    first, second = collect_windows_by_conversation(
        build_chat_windows(turns_df, budget=21, history=5, count_tokens=length)
    )[1]
    system_turn = "<turn>system<text>S</turn>\n"
    assert (
        first["text"]
        == system_turn
        + "<turn>user<text>aaaaaaa</turn>\n<turn>assistant<text>b</turn>\n"
    )
    assert re.findall("<text>(.*)</turn>", second["text"]) == ["S", "b", "c", "dd"]
    assert (
        first["learnt"],
        second["learnt"],
        second["n_repeated"],
        second["n_tokens"],
    ) == (["b"], ["dd"], 2, 21)


@pytest.mark.parametrize("heavy", [False, True])
def test_adversarial_texts_round_trip_and_windows_respect_budget(spark, request, heavy):
    if heavy:
        request.getfixturevalue("small_groups_are_heavy")
    rng = random.Random(8)
    rows = [(conv_id, -1, "system", "be brief") for conv_id in range(0, 12, 2)]
    for conv_id in range(12):
        for turn in range(conv_id**2):
            text = "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 3, 8, 40])))
            rows.append((conv_id, turn, ("user", "assistant")[turn % 2], text))
    conversations = collect_windows_by_conversation(
        build_chat_windows(
            create_test_df(spark, TABLES["conversations"], rows), 120, 30, length
        )
    )
    assert_round_trip(conversations, rows)
    for window in (window for windows in conversations.values() for window in windows):
        token_counts = [
            len(text) + TURN_TOKENS
            for text in re.findall("(?s)<text>(.*?)</turn>", window["text"])
        ]
        has_system = window["conv_id"] % 2 == 0
        assert (
            window["text"].startswith("<turn>system<text>be brief</turn>") == has_system
        )
        assert sum(token_counts) == window["n_tokens"] and window["over_budget"] == (
            sum(token_counts) > 120
        )
        assert sum(token_counts[has_system : window["n_repeated"]]) <= 30
        assert not window["over_budget"] or len(token_counts) == 1 + has_system


def test_edge_case_turns_round_trip(spark):
    rows = [
        (1, 0, "system", "long " * 3000),
        (1, 1, "assistant", None),
        (1, 1, None, "a tie"),
        (1, None, "assistant", "no number"),
        (2, 0, "system", "twice"),
        (2, 0, "system", "twice"),
        (2, 1, "assistant", "twice"),
        (2, 1, "assistant", "twice"),
        (3, 0, "<text>\n</turn>\n", "an odd role"),
        (None, 0, "assistant", "x<" * 500_000),
    ]
    assert_round_trip(
        collect_windows_by_conversation(
            build_chat_windows(create_test_df(spark, TABLES["conversations"], rows))
        ),
        rows,
    )


def test_empty_input(spark):
    assert build_chat_windows(
        create_test_df(spark, TABLES["conversations"], [])
    ).isEmpty()


def test_query_on_sample_data(spark, data_dir):
    rows = [tuple(row.values()) for row in read_stored_rows(data_dir, "conversations")]
    assert_round_trip(
        collect_windows_by_conversation(conversation_windows(spark, data_dir)), rows
    )
