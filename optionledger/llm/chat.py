"""Conversation reconstruction from event logs, and chat templating for training.

The template is `<s>[SYS]...[/SYS][INST]...[/INST][ASST]...</s>`, with `[ROLE]name[TEXT]...[/ROLE]`
for any other role. Message text is escaped to prevent marker injection: backslashes are doubled,
and a backslash is inserted after the first character of each control string.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count_if,
    first,
    floor,
    lag,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from optionledger.llm.columns import sanitize_text

CREATE = "create"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

BEGIN = "<s>"
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ASST]", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_ROLE_END = "[/ROLE]"
CONTROL_STRINGS = (BEGIN, *sum(MARKERS.values(), ()), _ROLE, _TEXT, _ROLE_END)

_ESCAPE_PATTERN = "|".join(
    [
        r"\\",
        *(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in CONTROL_STRINGS
        ),
    ]
)
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_SECTION_KEYS = ("conv_id", "section")


def resolve_messages(events: DataFrame, turns_per_section: int = 256) -> DataFrame:
    """Replay events into messages: `conv_id`, `section`, `turn`, `message_id`, `role`, `text`.

    Each event has a message key (`conv_id`, `turn`, `message_id`) plus `seq`, `kind`, `role` and
    `text`; other columns are ignored. A message's events are applied in `seq` order. `create`,
    `edit` and `regenerate` overwrite its text, `delta` appends to it, and `delete` removes it until
    the next overwrite. Other kinds are ignored. The latest non-null role is used.

    Duplicate events are applied once. A null `seq` sorts first; ties on `seq` put deltas last, then
    sort by kind and text. A null text or role is treated as empty.

    The log is partitioned by conversation, with long conversations split into sections of turns.
    Superseded events are filtered out before aggregation.
    """
    section = floor(col("turn") / turns_per_section)
    message_keys = (*_SECTION_KEYS, "turn", "message_id")
    event_log = (
        events.filter(col("kind").isin(CREATE, DELTA, EDIT, REGENERATE, DELETE))
        .withColumns({"section": section, "text": sanitize_text()})
        .select(*message_keys, "seq", "kind", "role", "text")
        .repartition(*_SECTION_KEYS)
    )
    is_reset = col("kind") != DELTA
    event = struct("seq", (~is_reset).alias("appends"), "kind", "text", "role")
    newest_first = Window.partitionBy(*message_keys).orderBy(event.desc())
    newer_events_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    full_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        event_log.select(
            *message_keys,
            event.alias("event"),
            first("role", ignorenulls=True).over(full_window).alias("role"),
            (count_if(is_reset).over(newer_events_window) > 0).alias("superseded"),
            lag(event).over(newest_first).eqNullSafe(event).alias("repeated"),
        )
        .filter("NOT superseded AND NOT repeated")
        .groupBy(*message_keys, "role")
        .agg(sort_array(collect_list("event")).alias("events"))
        .filter(col("events")[0]["kind"] != DELETE)
        .select(
            *message_keys,
            sanitize_text("role").alias("role"),
            array_join("events.text", ""),
        )
        .toDF(*message_keys, "role", "text")
    )


def render(
    messages: DataFrame, part_chars: int = 1 << 20, learn_end: bool = False
) -> DataFrame:
    """Apply the chat template to the output of `resolve_messages`.

    Returns `conv_id`, `section`, `part`, `n_turns`, `text` and `loss_spans`. To reassemble a
    conversation, order its rows by `section` (nulls last) and `part`. Most fit in one row; a new
    part starts at the first turn past each multiple of `part_chars` code points. Every row starts
    with `<s>` and contains complete turns, ordered by `turn` (nulls last), role and text.

    The loss mask covers assistant text, plus its end marker if `learn_end` is set. Each span is a
    zero-based `[start, end)` range of code points in the row's text.
    """
    role = col("role")
    length = F.length("marked").cast("bigint")
    prefix = concat(lit(_ROLE), escape(role), lit(_TEXT))
    suffix = lit(_ROLE_END)
    for name, (start_marker, end_marker) in MARKERS.items():
        prefix = when(role == name, start_marker).otherwise(prefix)
        suffix = when(role == name, end_marker).otherwise(suffix)
    turn_window = Window.partitionBy(*_SECTION_KEYS).orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    offset = (
        F.sum(length).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        - length
    )

    start_marker, end_marker = MARKERS["assistant"]

    def get_loss_span(turn: Column) -> Column:
        start = turn["offset"] - col("first_offset") + len(BEGIN)
        end = start + F.length(turn["marked"]) - (0 if learn_end else len(end_marker))
        return struct((start + len(start_marker)).alias("start"), end.alias("end"))

    assistant_turns = F.filter("turns", lambda turn: turn["role"] == "assistant")
    return (
        messages.withColumn("marked", concat(prefix, escape(col("text")), suffix))
        .withColumn("offset", offset)
        .groupBy(*_SECTION_KEYS, floor(col("offset") / part_chars).alias("part"))
        .agg(
            sort_array(collect_list(struct("offset", "role", "marked"))).alias("turns"),
            F.min("offset").alias("first_offset"),
        )
        .select(
            *_SECTION_KEYS,
            "part",
            size("turns").alias("n_turns"),
            concat(lit(BEGIN), array_join("turns.marked", "")).alias("text"),
            transform(assistant_turns, get_loss_span).alias("loss_spans"),
        )
    )


def escape(text: Column) -> Column:
    """Escape backslashes and control strings in the text."""
    return regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: str) -> str:
    """Undo `escape`."""
    return re.sub(r"\\(.)", r"\1", text)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse a formatted conversation, yielding `(role, text)` for each turn."""
    role_by_marker = {start_marker: role for role, (start_marker, _) in MARKERS.items()}
    segments = _CONTROL_PATTERN.split(formatted)
    for preceding_text, marker, text in zip(
        segments[::2], segments[1::2], segments[2::2]
    ):
        if marker == _TEXT:
            yield unescape(preceding_text), unescape(text)
        elif marker in role_by_marker:
            yield role_by_marker[marker], unescape(text)
