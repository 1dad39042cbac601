"""Tests for chat event replay and formatting. All chat turns here are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from markbook.llm.chat import (
    EVENT_KINDS,
    replay_events,
    format_chats,
    parse_turns,
    extract_loss_text,
)
from tests.llm.corpus import create_df, uses_python_workers, with_conflicting_columns

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def decode_parts(parts_df):
    """Return the parsed turns and loss mask text of each part, in order."""
    text = F.col("text")
    decoded_df = parts_df.orderBy("conv_id", "part").select(
        parse_turns(text), extract_loss_text(text, F.col("loss_spans"))
    )
    return [
        ([tuple(turn) for turn in turns], loss_text)
        for turns, loss_text in decoded_df.collect()
    ]


def test_formats_streamed_edited_and_regenerated_messages_with_loss_mask(spark):
    events = [
        (1, 1, 11, 7, "delta", None, "é."),
        (1, 0, 10, 1, "message", "user", "Helo"),
        (1, 1, 11, 2, "message", "assistant", ""),
        (1, 1, 11, 3, "delta", None, "What?"),
        (1, 0, 10, 4, "edit", None, "Hello"),
        (1, 1, 11, 5, "regenerate", None, None),
        (1, 1, 11, 6, "delta", None, "Ol"),
        (1, 1, 11, 6, "delta", None, "Ol"),
        (1, 2, 12, 8, "message", "user", "oops"),
        (1, 2, 12, 9, "delete", None, None),
        (1, 0, 10, 10, "thumbs_up", None, "ignored"),
    ]
    parts_df = format_chats(
        with_conflicting_columns(create_df(spark, events, EVENTS_SCHEMA)).withColumn(
            "part", F.lit("mine")
        )
    )
    (part,) = parts_df.collect()
    assert (
        part.text
        == "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nOlé.<|im_end|>\n"
    )
    assert [part.text[start:end] for start, end in part.loss_spans] == ["Olé."]
    assert not uses_python_workers(parts_df)


def test_replay_of_random_events_matches_sequential_application(spark):
    rng = random.Random(1)
    events, state = [], {}
    for seq in range(900):
        conv_id = rng.randrange(12)
        turn = rng.randrange(9)
        kind = rng.choice([*EVENT_KINDS, "delta", "delta"])
        text = rng.choice(["", f"t{seq} ", f"ü{seq}"])
        events.append((conv_id, turn, 0, seq, kind, "user", text))
        if kind == "delete":
            state[conv_id, turn] = None
        elif kind != "delta":
            state[conv_id, turn] = text
        elif state.setdefault((conv_id, turn), "") is not None:
            state[conv_id, turn] += text
    shuffled_events = rng.sample(events + events[::5], len(events) + len(events[::5]))
    messages = replay_events(create_df(spark, shuffled_events, EVENTS_SCHEMA)).collect()
    assert sorted((m.conv_id, m.turn, m.text) for m in messages) == sorted(
        (*message_key, text) for message_key, text in state.items() if text is not None
    )


def test_special_tokens_in_text_or_role_cannot_inject_turns(spark):
    rng = random.Random(2)
    fragments = [
        "<",
        "|",
        ">",
        "\\",
        "\n",
        "$1",
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "😀",
        " ",
        "%",
        "+",
    ]
    turns = [
        (
            rng.choice(["assistant", "".join(rng.choices(fragments, k=3))]),
            "".join(rng.choices(fragments, k=rng.randrange(9))),
        )
        for _ in range(120)
    ]
    events = [
        (1, n, n, 0, "message", role, text) for n, (role, text) in enumerate(turns)
    ]
    loss_text = "".join(text for role, text in turns if role == "assistant")
    assert decode_parts(format_chats(create_df(spark, events, EVENTS_SCHEMA))) == [
        (turns, loss_text)
    ]


def test_splits_long_conversation_without_dropping_turns(spark):
    events = [
        (1, n, n, 0, "message", "assistant", str(n) * (300_000 if n == 4 else 1))
        for n in range(25)
    ]
    parts = decode_parts(
        format_chats(create_df(spark, events, EVENTS_SCHEMA), turns_per_part=10)
    )
    assert [len(turns) for turns, _ in parts] == [10, 10, 5]
    assert "".join(loss_text for _, loss_text in parts) == "".join(
        event[-1] for event in events
    )


def test_nulls_and_ties_are_ordered_deterministically(spark):
    events = [
        (None, 0, 1, None, "message", "user", "b"),
        (None, 0, 2, None, "message", "user", "a"),
        (None, 0, 3, None, "message", "user", "a"),
        (None, 1, None, 5, "delta", None, "!"),
        (None, 1, None, 5, "message", "assistant", None),
        (None, None, 4, 1, "message", None, None),
        (None, 2, 5, 1, None, "user", "of no kind"),
    ]
    assert decode_parts(format_chats(create_df(spark, events, EVENTS_SCHEMA))) == [
        ([("", "")], ""),
        ([("user", "a"), ("user", "a"), ("user", "b"), ("assistant", "!")], "!"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(create_df(spark, [], EVENTS_SCHEMA)).collect() == []
