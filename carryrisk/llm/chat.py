"""Rebuild conversations from their event logs and render them for training.

An event has ``conv_id``, the ``turn`` and ``message_id`` of its message, a sequence number
``seq``, a ``kind``, and a ``role`` and ``text``. The event kinds are:

- ``message``: starts the message with this text;
- ``delta``: appends this text;
- ``edit``: replaces the message text;
- ``regenerate``: discards the response so far and restarts it with this text.

This module uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    instr,
    left,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
    zeroifnull,
)

from carryrisk.functions.numbers import integer_divide
from carryrisk.llm.columns import bind, null_to_empty
from carryrisk.llm.rows import split_skewed_keys

RESET_EVENT_TYPES = ("message", "edit", "regenerate")
DELTA_EVENT_TYPE = "delta"

# ChatML turn delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

EVENTS_PER_CHUNK = 16_384
TURNS_PER_PART = 256

_PART_KEY = ("conv_id", "part")
_MESSAGE_KEY = (*_PART_KEY, "turn", "message_id")


def escape(text: Column) -> Column:
    r"""Escape special tokens by inserting an extra backslash between ``<`` and ``|``."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`, restoring the exact original text."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _merge_changes(changes: Column) -> Column:
    """Sort changes by sequence number and merge them into one change with the same schema.

    Text before the last reset is discarded and later deltas are appended. The merge is
    associative, so chunks of a log can be merged separately and their results merged again.
    """

    def merge_sorted(ordered: Column) -> Column:
        reset_indices = transform(
            ordered, lambda change, i: when(~change["appends"], i)
        )
        last_reset = array_max(reset_indices)
        fragments = F.slice(ordered["text"], zeroifnull(last_reset) + 1, size(ordered))
        return struct(
            ordered[0]["seq"].alias("seq"),
            last_reset.isNull().alias("appends"),
            array_join(fragments, "").alias("text"),
            try_element_at(array_compact(ordered["role"]), lit(-1)).alias("role"),
        )

    return bind(sort_array(changes), merge_sorted)


def reconstruct_messages(
    events: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    events_per_stretch: int = EVENTS_PER_CHUNK,
) -> DataFrame:
    """Return the final ``role`` and ``text`` of each ``(conv_id, part, turn, message_id)``.

    The log is shuffled once, into conversation parts of ``turns_per_part`` turns, so
    :func:`render_messages` needs no further shuffle. Skewed parts, with more than
    ``events_per_stretch`` events, are pre-aggregated in chunks of that size, which does not change
    the result. Neither a long conversation nor a heavily edited message has to fit in one task.

    Events are deduplicated, and those with a null or unknown kind are ignored. A null ``seq``
    sorts first; ties put resets before deltas and are then broken by text. Null text is treated as
    empty. The role is the last non-null one, or empty if there is none. A null ``conv_id``,
    ``turn`` or ``message_id`` is a valid grouping key. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    if min(turns_per_part, events_per_stretch) < 1:
        raise ValueError("turns_per_part and events_per_stretch must be positive")
    change = struct(
        "seq",
        (col("kind") == DELTA_EVENT_TYPE).alias("appends"),
        null_to_empty("text").alias("text"),
        "role",
    )
    changes = (
        events.filter(col("kind").isin(DELTA_EVENT_TYPE, *RESET_EVENT_TYPES))
        .withColumn("part", integer_divide("turn", lit(turns_per_part)))
        .select(*_MESSAGE_KEY, change.alias("change"))
    )
    merged = _merge_changes(collect_set("change")).alias("change")
    non_skewed, skewed = split_skewed_keys(changes, _PART_KEY, events_per_stretch)
    chunk_id = integer_divide("change.seq", lit(events_per_stretch))
    return (
        non_skewed.union(
            skewed.groupBy(*_MESSAGE_KEY, chunk_id).agg(merged).select(changes.columns)
        )
        .repartition(*_PART_KEY)
        .groupBy(*_MESSAGE_KEY)
        .agg(merged)
        .select(
            *_MESSAGE_KEY, null_to_empty("change.role").alias("role"), "change.text"
        )
    )


def render_messages(
    messages: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    learn_to_stop: bool = False,
) -> DataFrame:
    """Render reconstructed messages as ChatML, one row per conversation part.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``. A conversation is the
    concatenation of its parts in order; only very long ones have more than one. Messages are
    ordered by turn (nulls last), then by id.

    Each span is ``(start, end)`` in code points of the part's text, end exclusive. It covers the
    escaped text of one message whose role is in ``loss_roles``, plus the end delimiter if
    ``learn_to_stop`` is set. Roles are URL-encoded so that they cannot inject a turn either.
    """
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    rendered_turn = concat(header, escape(col("text")), lit(f"{TURN_END}\n"))
    cumulative_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", "message_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    masked_suffix_length = 1 if learn_to_stop else 1 + len(TURN_END)
    span = struct(
        (col("through") - length("rendered") + length(header)).alias("start"),
        (col("through") - masked_suffix_length).alias("end"),
    )
    sorted_turns = sort_array(collect_list(struct("through", "rendered")))
    loss_spans = collect_list(when(col("role").isin(*loss_roles), span))
    return (
        messages.withColumn("rendered", rendered_turn)
        .withColumn("through", F.sum(length("rendered")).over(cumulative_window))
        .groupBy("conv_id", "part")
        .agg(
            count("*").alias("n_turns"),
            array_join(sorted_turns["rendered"], "").alias("text"),
            sort_array(loss_spans).alias("loss_spans"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse rendered text back into the original ``(role, text)`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role_end = instr(turn, "\n")
        body = substr(turn, role_end + 1, length(turn) - role_end - len(TURN_END) - 1)
        role = url_decode(left(turn, role_end - 1))
        return struct(role.alias("role"), unescape(body).alias("text"))

    turns = split(text, rf"\Q{TURN_START}\E")
    return transform(F.filter(turns, lambda turn: turn != ""), parse_turn)


def extract_loss_texts(text: Column, spans: Column) -> Column:
    """Extract and unescape the text covered by each loss span."""
    return transform(
        spans,
        lambda span: unescape(
            substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )
