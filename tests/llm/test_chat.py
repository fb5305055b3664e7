"""Tests for rebuilding conversations from event logs and round-tripping them through the chat template."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.tables import create_df
from tillhouse.llm.chat import ChatTemplate, format_chats

# All chat turns in this file are synthetic test data.
EVENTS_SCHEMA = (
    "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string"
)
TEMPLATE = ChatTemplate()
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        ["<turn>", "</turn>", "<text>", "\\", "<", "turn>", "\n", "é", "😀"]
    )
).map("".join)


def parse_conversations(parts_df) -> dict:
    turns_by_conv_id = {}
    for row in sorted(parts_df.collect(), key=lambda row: row.part):
        turns_by_conv_id.setdefault(row.conv_id, []).extend(
            TEMPLATE.parse(row.formatted)
        )
    return turns_by_conv_id


@given(st.lists(st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_template_round_trips_turns_and_training_spans(turns):
    formatted, spans = TEMPLATE.render(turns)

    assert TEMPLATE.parse(formatted) == turns
    assert formatted.count("<turn>") == formatted.count("</turn>") == len(turns)
    training_texts = [TEMPLATE.unescape(formatted[start:end]) for start, end in spans]
    assert training_texts == [
        text for role, text in turns if role == "assistant" and text
    ]


@pytest.mark.parametrize("part_turns", [256, 2])
def test_applies_deltas_edits_and_regenerations_regardless_of_arrival_order(
    spark, part_turns
):
    event_log = [
        (0, "message", "system", "Be brief."),
        (1, "message", "user", "Tow plus two?"),
        (2, "message", "assistant", "Pardon"),
        (3, "message", "user", "Never mind."),
        (4, "message", "assistant", "Fine."),
        (1, "edit", None, "Two plus two?"),
        (2, "delta", None, "? This arrives too late."),
        (2, "message", "assistant", "Five"),
        (2, "regenerate", None, None),
        (2, "delta", None, "Fo"),
        (2, "delta", None, "ur."),
        (0, "delete", None, None),
        (3, "message", "user", "Thanks."),
    ]
    events = [
        (conv_id, seq, *event)
        for conv_id in (1, 2)
        for seq, event in enumerate(event_log)
    ] * 2
    random.Random(0).shuffle(events)
    expected_turns = [
        ("user", "Two plus two?"),
        ("assistant", "Four."),
        ("user", "Thanks."),
    ]

    parts_df = format_chats(
        create_df(spark, EVENTS_SCHEMA, events).repartition(3), part_turns=part_turns
    )

    assert parse_conversations(parts_df) == {1: expected_turns, 2: expected_turns}


def test_handles_nulls_ties_long_conversations_and_extra_columns(spark):
    long_text = "x" * 2_000_000
    events = [(1, turn, turn, "message", "user", str(turn)) for turn in range(1000)]
    events += [
        (None, None, None, "message", None, None),
        (None, 1, 5, "message", "assistant", long_text),
    ]
    events += [
        (2, 1, 0, "delta", None, "c"),
        (2, 1, 0, "delta", None, "b"),
        (2, 1, 0, "message", "user", "a"),
    ]
    events += [
        (3, 1, 0, None, "user", "?"),
        (3, 2, 0, "ping", "user", "?"),
        (3, 3, 0, "delta", "user", "?"),
    ]

    parts_df = format_chats(
        create_df(spark, EVENTS_SCHEMA, events).withColumns(
            {"part": F.lit("p"), "rewound": F.lit(9)}
        )
    )

    assert parts_df.agg(F.max("n_turns")).first()[0] == 256
    assert parse_conversations(parts_df) == {
        1: [("user", str(turn)) for turn in range(1000)],
        None: [("assistant", long_text), ("", "")],
        2: [("user", "abc")],
    }


def test_returns_all_parts_across_multiple_batches(spark):
    texts = {conv_id: str(conv_id) * 900_000 for conv_id in range(10)}
    events = [
        (conv_id, 0, 0, "message", "user", text) for conv_id, text in texts.items()
    ]

    parts_df = format_chats(create_df(spark, EVENTS_SCHEMA, events))

    assert parse_conversations(parts_df) == {
        conv_id: [("user", text)] for conv_id, text in texts.items()
    }


def test_handles_empty_input(spark):
    assert format_chats(create_df(spark, EVENTS_SCHEMA, [])).isEmpty()
