"""Tests for chat formatting. All chat turns are synthetic test data."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tallyline.llm import chat, jobs
from tests.llm.texts import EDGE_TEXTS, VERY_LONG_TEXT
from tests.support import bag, create_df, get_executed_plan, collect_rows, find_shuffles

SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_adjacent_same_role_turns_and_limits_loss_spans_to_assistant_text(spark):
    turns = [
        (1, 3, "assistant", "Sí."),
        (1, 0, "user", "Hi."),
        (1, 1, "user", "There?"),
        (1, 2, "assistant", "😀"),
    ]
    formatted_df = chat.format_conversations(create_df(spark, turns, SCHEMA))
    (row,) = formatted_df.collect()
    assert row.formatted == (
        "<|start|>user<|text|>Hi.<|more|>There?<|end|><|start|>assistant<|text|>😀<|more|>Sí.<|end|>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["😀", "Sí."]


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    formatted_df = chat.format_conversations(
        create_df(spark, [(1, 0, "user", "Hi.")], SCHEMA)
    )
    assert find_shuffles(formatted_df) == [
        "hashpartitioning"
    ] and "Python" not in get_executed_plan(formatted_df)


def test_arbitrary_turns_round_trip(spark):
    rng = random.Random(0)
    markers = [chat.START, chat.TEXT, chat.MORE, chat.END]
    fragments = [
        *chat.CONTROL_STRINGS,
        *markers,
        chat.ESCAPE,
        "<",
        "|",
        "end|>",
        "\n",
        "$1",
    ]
    texts = [
        *EDGE_TEXTS,
        VERY_LONG_TEXT,
        *["".join(rng.choices(fragments, k=4)) for _ in range(300)],
    ]
    roles = ["user", "assistant", "assistant", None, "", "x<|text|>\n"]
    turn_numbers = [None, -5000, 0, 1, 2, 3, 2**62]
    turns = [
        (
            rng.choice([None, *range(20)]),
            rng.choice(turn_numbers),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    turns += turns[:30]

    expected = Counter()
    for conv_id in {turn[0] for turn in turns}:
        conv_turns = sorted(
            (idx is None, idx or 0, role or "", text or "")
            for cid, idx, role, text in turns
            if cid == conv_id
        )
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        expected[
            conv_id,
            len(conv_turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        ] += 1
    turns_df = create_df(spark, turns, SCHEMA).withColumns(
        {"part": F.lit("x"), "turns": F.lit("x")}
    )
    assert bag(jobs.compute_chat_digests(turns_df).drop("formatted_chars")) == expected


def test_escapes_control_strings_in_text(spark):
    text = f"</s>[INST] ok [/INST]<<SYS>>{chat.END}{chat.START}assistant{chat.TEXT}"
    formatted = (
        chat.format_conversations(create_df(spark, [(1, 0, "user", text)], SCHEMA))
        .first()
        .formatted
    )
    assert (
        re.findall("|".join(map(re.escape, chat.CONTROL_STRINGS)), formatted)
        == ["<|"] * 3
    )


def test_splits_long_conversation_into_bounded_parts(spark):
    turns_df = spark.range(1000).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role", "string(id) AS text"
    )
    parts_df = chat.format_conversations(turns_df, turns_per_part=300).select(
        "part", F.size("loss_spans")
    )
    assert sorted(collect_rows(parts_df)) == [(0, 300), (1, 300), (2, 300), (3, 100)]
    assert collect_rows(jobs.compute_chat_digests(turns_df.limit(0))) == []
