"""Rebuild chats from event logs and render them for training, using only DataFrame functions.

A log has one row per event: ``conv_id``, ``turn`` (the message's position in the conversation),
``message_id``, ``seq`` (the event order), ``kind``, ``role`` and ``text``. The event kinds are

* ``message``, which creates a message;
* ``delta``, which appends streamed text to it;
* ``edit`` and ``regenerate``, which overwrite its text;
* ``delete``, which removes it until it is recreated, edited or regenerated.

The log is shuffled once, by conversation and part. Each conversation is split into parts of
``turns_per_part`` turns to spread very long ones across tasks; concatenating the parts in order
gives the full text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    lag,
    last,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from castmart.llm.frames import text_or_empty

ASSISTANT = "assistant"
# Opening and closing turn markers for each standard role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
# Custom roles are rendered as [ROLE]name[TEXT]text[/ROLE].
ROLE_OPEN = "[ROLE]"
ROLE_TEXT = "[TEXT]"
ROLE_CLOSE = "[/ROLE]"
CONTROL_STRINGS = (*sum(ROLE_MARKERS.values(), ()), ROLE_OPEN, ROLE_TEXT, ROLE_CLOSE)

_RESET_EVENTS = ("message", "edit", "regenerate", "delete")
_PART_KEY = ("conv_id", "part")
_MESSAGE_KEY = (*_PART_KEY, "turn", "message_id")
_CONTROL_SUFFIX_PATTERN = "|".join(
    re.escape(control[1:]) for control in CONTROL_STRINGS
)


def format_chats(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Return ``conv_id``, ``part``, ``formatted`` and ``loss_spans`` for each conversation part.

    ``loss_spans`` locates the assistant's text in ``formatted`` by zero-based ``start`` and
    ``length``, in code points. Messages are ordered by turn (nulls last), then by role and text.

    A null text or role is treated as empty, and null ids are grouped like any other id. Duplicate
    events count once. Events with a null ``seq`` sort first, and ties are broken by content.
    Events of an unknown or null kind are ignored. A delta with no preceding message creates one.
    Other columns are ignored, and conversations with no remaining messages produce no rows.
    """
    return render_messages(replay_events(events, turns_per_part))


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert each completed turn (``conv_id, turn, role, text``) to its own ``message`` event."""
    return turns.select(
        *["conv_id", "turn", "role", "text"],
        monotonically_increasing_id().alias("message_id"),
        lit(0).alias("seq"),
        lit("message").alias("kind"),
    )


def replay_events(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Replay the event log to get the final state of each message.

    The result has ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.
    """
    last_part = lit(2**63 - 1)
    event_log = events.filter(col("kind").isin("delta", *_RESET_EVENTS)).select(
        *["conv_id", "turn", "message_id", "seq", "kind", "role"],
        coalesce(floor(col("turn") / turns_per_part), last_part).alias("part"),
        text_or_empty().alias("text"),
    )
    is_delta = col("kind") == "delta"
    message_window = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        "seq", is_delta, "kind", "text", "role"
    )
    unbounded_window = message_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    event = struct("seq", "kind", "text", "role")
    event_log = event_log.repartition(*_PART_KEY).withColumns(
        {
            "step": row_number().over(message_window),
            "redelivered": event.eqNullSafe(lag(event).over(message_window)),
            "version": count_if(~is_delta).over(message_window),
            "versions": count_if(~is_delta).over(unbounded_window),
            "role": last("role", ignorenulls=True).over(unbounded_window),
        }
    )
    messages = (
        event_log.filter("version = versions AND NOT redelivered")
        .groupBy(*_MESSAGE_KEY, text_or_empty("role").alias("role"))
        .agg(
            _concat_in_order(struct("step", "text")).alias("text"),
            bool_or(col("kind") == "delete").alias("deleted"),
        )
    )
    return messages.filter(~col("deleted")).drop("deleted")


def render_messages(messages: DataFrame) -> DataFrame:
    """Render each part's messages as one string with role markers, and compute its loss spans."""
    role = col("role")
    custom_opening = concat(lit(ROLE_OPEN), escape(role), lit(ROLE_TEXT))
    opening = coalesce(
        *[when(role == r, markers[0]) for r, markers in ROLE_MARKERS.items()],
        custom_opening,
    )
    closing = coalesce(
        *[when(role == r, markers[1]) for r, markers in ROLE_MARKERS.items()],
        lit(ROLE_CLOSE),
    )
    turns = messages.withColumns(
        {"opening": opening, "body": escape(col("text")), "closing": closing}
    )
    rendered_turn = concat("opening", "body", "closing")
    part_window = Window.partitionBy(*_PART_KEY).orderBy("turn", "role", "text")
    end_offset = F.sum(length(rendered_turn)).over(
        part_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = turns.withColumn("offset", end_offset - length(rendered_turn))
    span = struct(
        (col("offset") + length("opening")).alias("start"),
        length("body").alias("length"),
    )
    return turns.groupBy(*_PART_KEY).agg(
        _concat_in_order(struct("offset", rendered_turn.alias("text"))).alias(
            "formatted"
        ),
        sort_array(collect_list(when(role == ASSISTANT, span))).alias("loss_spans"),
    )


def escape(text: Column) -> Column:
    """Escape control strings by inserting a backslash; already escaped ones get another."""
    return regexp_replace(
        text, rf"([<\[])(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))", r"$1\\"
    )


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return regexp_replace(
        text, rf"([<\[])\\(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))", "$1"
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted chat into an array of ``role`` and ``text`` structs, one per turn."""
    opening_pattern = "|".join(
        re.escape(opening) for opening, _ in ROLE_MARKERS.values()
    )
    closing_pattern = "|".join(
        map(re.escape, [*(markers[1] for markers in ROLE_MARKERS.values()), ROLE_CLOSE])
    )
    custom_role_pattern = f"{re.escape(ROLE_OPEN)}(.*?){re.escape(ROLE_TEXT)}"
    turn_pattern = lit(
        f"(?s)({opening_pattern}|{custom_role_pattern})(.*?)(?:{closing_pattern})"
    )

    def parse_turn(opening: Column, body: Column) -> Column:
        standard_roles = [
            when(opening == markers[0], role) for role, markers in ROLE_MARKERS.items()
        ]
        custom_role = unescape(regexp_extract(opening, f"(?s){custom_role_pattern}", 1))
        return struct(
            coalesce(*standard_roles, custom_role).alias("role"),
            unescape(body).alias("text"),
        )

    matches = [regexp_extract_all(formatted, turn_pattern, group) for group in (1, 3)]
    return zip_with(*matches, parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            substring(formatted, (span["start"] + 1).cast("int"), span["length"])
        )

    return array_join(transform(loss_spans, extract_span), "")


def _concat_in_order(indexed_text: Column) -> Column:
    """Concatenate the ``text`` fields of a group's structs, sorted by their first field."""
    return array_join(sort_array(collect_list(indexed_text))["text"], "")
