"""Tests for chat event replay and formatting. All chat turns are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import col, lit

from castmart.llm import chat
from tests.compare import assert_same_rows
from tests.llm import corpus

EVENTS_SCHEMA = "conv_id long, turn long, message_id string, seq long, kind string, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def apply_message_events(spark, events: list[tuple]) -> list[tuple]:
    """Replay a message's ``(seq, kind, role, text)`` events and return its final role and text."""
    df = spark.createDataFrame(
        [(1, 0, "m", *event) for event in reversed(events)], EVENTS_SCHEMA
    )
    return chat.replay_events(df.repartition(3)).select("role", "text").collect()


def test_renders_deltas_edits_and_regenerations(spark):
    events = [
        (1, 0, "s", 0, "message", "system", "Be brief."),
        (1, 1, "q", 1, "message", "user", "2+3?"),
        (1, 2, "a", 2, "message", "assistant", "F"),
        (1, 2, "a", 3, "delta", None, "ive"),
        (1, 1, "q", 4, "edit", None, "2+2?"),
        (1, 2, "a", 5, "regenerate", None, None),
        (1, 2, "a", 7, "delta", None, "ur 😀"),
        (1, 2, "a", 6, "delta", None, "Fo"),
        (1, 3, "x", 8, "message", "user", "oops"),
        (1, 3, "x", 9, "delete", None, None),
        (2, 0, "x", 0, "delete", None, None),
    ]
    df = spark.createDataFrame(events, EVENTS_SCHEMA)
    df = df.select(
        "*",
        *[
            lit(1).alias(name)
            for name in (*corpus.CONFLICTING_COLUMN_NAMES, "step", "version")
        ],
    )
    expected = "[SYS]Be brief.[/SYS][INST]2+2?[/INST]<s>Four 😀</s>"
    assert chat.format_chats(df).collect() == [
        (1, 0, expected, [(expected.index("Four"), 6)])
    ]


def test_deduplicates_redelivered_events(spark):
    events = [
        (0, "message", "assistant", "h"),
        (1, "delta", None, "a"),
        (2, "delta", None, "a"),
    ]
    assert apply_message_events(spark, events * 2) == [("assistant", "haa")]


def test_replay_handles_edge_case_events(spark):
    assert apply_message_events(
        spark, [(5, "delta", None, "b"), (None, "delta", None, "a")]
    ) == [("", "ab")]
    ignored = [(1, "rating", None, "x"), (2, None, None, "y")]
    assert apply_message_events(spark, [(0, "message", "user", "a"), *ignored]) == [
        ("user", "a")
    ]
    tied = [(1, "delta", None, "c"), (1, "edit", "user", "b"), (1, "edit", "user", "a")]
    assert apply_message_events(spark, tied) == [("user", "bc")]
    restored = [
        (0, "message", "user", "a"),
        (1, "delete", None, None),
        (2, "edit", None, "b"),
    ]
    assert apply_message_events(spark, restored) == [("user", "b")]


def test_arbitrary_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *chat.CONTROL_STRINGS,
        *"<[\\/]>s\n😀$",
        "INST]",
        "s>",
        "<\\s>",
        "[\\\\/SYS]",
    ]
    roles = [*chat.ROLE_MARKERS, "assistant", "tool", "", "[TEXT]", "a\nb<"]
    turns = [
        (
            conv,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(7))),
        )
        for conv in range(300)
        for turn in range(4)
    ]
    turns.append(
        (
            None,
            None,
            "assistant",
            corpus.generate_prose(60_000, 0) + "<" + "\\" * 50_000,
        )
    )
    chats_df = chat.format_chats(
        chat.turns_to_events(spark.createDataFrame(turns, TURNS_SCHEMA))
    )
    text_col = col("formatted")
    parsed_rows = chats_df.select(
        "conv_id",
        chat.parse_turns(text_col),
        chat.extract_loss_text(text_col, col("loss_spans")),
    ).collect()
    assert len(parsed_rows) == 301
    for conv_id, parsed_turns, loss_text in parsed_rows:
        expected_turns = [turn[2:] for turn in turns if turn[0] == conv_id]
        assert parsed_turns == expected_turns
        assert loss_text == "".join(
            text for role, text in expected_turns if role == "assistant"
        )


def test_splits_long_conversation_into_contiguous_parts(spark):
    turns = [(1, turn, "user", str(turn)) for turn in [*range(-5, 1_000), None, 3]]
    events_df = chat.turns_to_events(spark.createDataFrame(turns, TURNS_SCHEMA))
    parts_df = chat.format_chats(events_df, turns_per_part=100)
    expected_order = [*range(-5, 4), *range(3, 1_000), None]
    texts = [part.formatted for part in parts_df.orderBy("part").collect()]
    assert len(texts) == 12
    assert "".join(texts) == "".join(f"[INST]{turn}[/INST]" for turn in expected_order)


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    empty_df = chat.format_chats(spark.createDataFrame([], EVENTS_SCHEMA))
    plan = corpus.get_physical_plan(empty_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert_same_rows(empty_df.collect(), [])
