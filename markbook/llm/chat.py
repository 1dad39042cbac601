"""Build chat transcripts from event logs: replay each message's events, then render turns with a loss mask.

Each event has `conv_id`, `turn` and `message_id`, which identify its message and the message's position in
the conversation, plus `seq`, `kind`, `role` and `text`. The supported kinds are:

- `message`, `edit`, `regenerate`: overwrite the message with this text;
- `delta`: append this text;
- `delete`: remove the message, unless a later event overwrites it.

A turn is rendered as `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline. The log is
shuffled once, by conversation and `part` (a range of turn numbers), so that a very long conversation
is split into bounded rows across many tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.llm.rows import or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")
TURNS_PER_PART = 128

_PART_KEYS = ("conv_id", "part")
_MESSAGE_KEYS = (*_PART_KEYS, "turn", "message_id")


def format_chats(
    events: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per conversation part, with `conv_id`, `part`, the rendered `text` and its `loss_spans`.

    Concatenating the parts in order gives the full transcript. Each span has a `start` and an exclusive `end`,
    in code points relative to its part, and covers only the escaped text of a `trained_role` turn.

    A null text or role is treated as empty. Null ids are grouped like any other value, and a null `turn` or
    `seq` sorts first. Redelivered events are deduplicated, and unknown kinds are ignored. For equal `seq`,
    deltas sort last and text breaks ties; messages within a turn are ordered by role and text. Other columns
    are ignored, and empty input returns no rows.
    """
    return render_messages(replay_events(events, turns_per_part), trained_role)


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Return the final `role` and `text` of each message: its latest overwrite plus any subsequent deltas."""
    kind = F.col("kind")
    event = F.struct(
        "seq",
        (kind == "delta").alias("appends"),
        "kind",
        or_empty("text").alias("text"),
        "role",
    )
    part = F.floor(F.col("turn") / turns_per_part)
    valid_events = (
        events.filter(kind.isin(*EVENT_KINDS))
        .select(
            "conv_id", part.alias("part"), "turn", "message_id", event.alias("step")
        )
        .repartition(*_PART_KEYS)
    )
    newest_first = Window.partitionBy(*_MESSAGE_KEYS).orderBy(F.desc("step"))
    later_events_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    all_events_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        valid_events.withColumns(
            {
                "superseded": F.count_if(~F.col("step.appends")).over(
                    later_events_window
                )
                > 0,
                "redelivered": F.col("step").eqNullSafe(
                    F.lag("step").over(newest_first)
                ),
                "role": or_empty(
                    F.first("step.role", ignorenulls=True).over(all_events_window)
                ),
            }
        )
        .filter("NOT superseded AND NOT redelivered")
        .groupBy(*_MESSAGE_KEYS, "role")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .filter(F.col("steps")[0]["kind"] != "delete")
        .select(*_MESSAGE_KEYS, "role", F.array_join("steps.text", "").alias("text"))
    )


def render_messages(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render the output of `replay_events`. Roles are percent-encoded so they cannot inject turn delimiters."""
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    turns = messages.withColumn("body", escape(F.col("text")))
    turns = turns.withColumn("rendered", F.concat(header, "body", F.lit(TURN_END)))
    cumulative_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = turns.withColumn(
        "end", F.sum(F.length("rendered")).over(cumulative_window) - len(TURN_END)
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    return turns.groupBy(*_PART_KEYS).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "rendered")))["rendered"], ""
        ).alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("role") == trained_role, span))).alias(
            "loss_spans"
        ),
    )


def escape(text: Column) -> Column:
    """Escape turn delimiters by adding a backslash wherever `<` is followed by zero or more backslashes and `|`."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Restore the original text. This is the exact inverse of `escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(transcript: Column) -> Column:
    """Parse a rendered transcript into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header_end = F.instr(turn, "\n")
        body = F.substring(
            turn, header_end + 1, F.length(turn) - header_end - len(TURN_END)
        )
        return F.struct(
            F.url_decode(F.left(turn, header_end - 1)).alias("role"),
            unescape(body).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(transcript, re.escape(TURN_START)), ""), parse_turn
    )


def extract_loss_text(transcript: Column, spans: Column) -> Column:
    """Unescape the text covered by each loss span and concatenate it without a separator."""
    span_texts = F.transform(
        spans,
        lambda span: F.substring(
            transcript, span["start"] + 1, span["end"] - span["start"]
        ),
    )
    return F.array_join(F.transform(span_texts, lambda body: unescape(body)), "")
