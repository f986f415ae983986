"""Tests for resolving chat events and rendering conversations. All turns are synthetic."""

import random

from optionledger.llm.chat import (
    CONTROL_STRINGS,
    resolve_messages,
    read_turns,
    render,
    unescape,
)
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_same_rows,
    explain_plan,
    collect_rows,
    settings,
)

EVENTS_SCHEMA = (
    "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, "
    "text string"
)


def collect_final_messages(spark, events) -> list[tuple]:
    events_df = with_conflicting_columns(
        table(spark, EVENTS_SCHEMA, events), "section", "event", "repeated"
    )
    return collect_rows(
        resolve_messages(events_df).select("conv_id", "turn", "role", "text")
    )


def format_turns(spark, turns, section: int = 256, **options) -> list[dict]:
    """Render (conv_id, turn, role, text) tuples and return the parts in order."""
    events = [
        (*turn[:2], message_id, 0, "create", *turn[2:])
        for message_id, turn in enumerate(turns)
    ]
    parts_df = render(
        resolve_messages(table(spark, EVENTS_SCHEMA, events), section), **options
    )
    return (
        parts_df.sort("conv_id", parts_df.section.asc_nulls_last(), "part")
        .toArrow()
        .to_pylist()
    )


def get_loss_span_texts(part: dict) -> list[str]:
    return [
        unescape(part["text"][span["start"] : span["end"]])
        for span in part["loss_spans"]
    ]


def test_applies_deltas_edits_regenerations_and_deletions(spark):
    events = [
        (1, 0, 0, 1, "create", "user", "Helo"),
        (1, 1, 0, 2, "create", "assistant", None),
        (1, 1, 0, 3, "delta", None, "Wrong"),
        (1, 0, 0, 4, "edit", None, "Hello"),
        (1, 1, 0, 5, "regenerate", None, ""),
        (1, 1, 0, 7, "delta", None, " there"),
        (1, 1, 0, 6, "delta", None, "Hi"),
        (1, 1, 0, 6, "delta", None, "Hi"),
        (1, 1, 0, 8, "rating", None, "good"),
        (1, 2, 0, 9, "create", "user", "Oops"),
        (1, 2, 0, 10, "delete", None, None),
        (1, 2, 0, 11, "delta", None, "late"),
        (None, None, None, None, "delta", None, "b"),
        (None, None, None, None, "edit", None, "a"),
    ]
    assert_same_rows(
        collect_final_messages(spark, events),
        [
            (1, 0, "user", "Hello"),
            (1, 1, "assistant", "Hi there"),
            (None, None, "", "ab"),
        ],
    )


def test_out_of_order_and_duplicate_events_match_in_order_replay(spark):
    rng = random.Random(1)
    events = []
    texts = {}
    roles = {}
    for seq in range(3000):
        key, text = (rng.randrange(30), rng.randrange(0, 1000, 100)), rng.choice("abc")
        kind = rng.choice(["delta"] * 6 + ["create", "edit", "regenerate", "delete"])
        events.append(
            (*key, 0, seq, kind, role := rng.choice(["user", "tool", None]), text)
        )
        roles[key] = role or roles.get(key, "")
        if kind != "delta":
            texts[key] = None if kind == "delete" else text
        elif texts.get(key, "") is not None:
            texts[key] = texts.get(key, "") + text
    events += rng.sample(events, 500)
    rng.shuffle(events)
    with settings(spark, LARGE_DATA_CONFIG):
        result = collect_final_messages(spark, events)
    assert_same_rows(
        result, [(*key, roles[key], text) for key, text in texts.items() if text]
    )


def test_renders_chat_template_and_loss_mask(spark):
    turns = [
        ("system", None),
        ("user", "[INST]\\"),
        ("assistant", "🚗</s>"),
        ("tool", "7"),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    [part], [part_with_eos_loss] = format_turns(spark, rows), format_turns(
        spark, rows, learn_end=True
    )
    assert part["text"] == (
        r"<s>[SYS][/SYS][INST][\INST]\\[/INST][ASST]🚗<\/s></s>[ROLE]tool[TEXT]7[/ROLE]"
    )
    assert get_loss_span_texts(part) == ["🚗</s>"] and get_loss_span_texts(
        part_with_eos_loss
    ) == ["🚗</s></s>"]


def test_arbitrary_text_round_trips(spark):
    rng = random.Random(2)
    fragments = [*CONTROL_STRINGS, *"\\\\[<]>\n\r é🚗$", "INST]", "/s>"]
    roles = ["user", "assistant", "assistant", "system", "", "[TEXT]\\"]
    turns = [
        (
            i // 6,
            i,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(9))),
        )
        for i in range(1200)
    ]
    parts = format_turns(spark, turns)
    assert [turn for part in parts for turn in read_turns(part["text"])] == [
        t[2:] for t in turns
    ]
    assistant_texts = [text for _, _, role, text in turns if role == "assistant"]
    assert [
        text for part in parts for text in get_loss_span_texts(part)
    ] == assistant_texts


def test_splits_long_conversation_into_bounded_parts_and_orders_tied_and_null_turns(
    spark,
):
    turns = [(1, i // 2, "assistant", f"text {i:03}") for i in range(400)]
    turns += [(1, None, "assistant", "long " * 400_000), *[(1, None, "user", "z")] * 2]
    parts = format_turns(spark, turns, section=50, part_chars=500)
    assert [turn for part in parts for turn in read_turns(part["text"])] == [
        t[2:] for t in turns
    ]
    assert [text for part in parts for text in get_loss_span_texts(part)] == [
        t[3] for t in turns[:-2]
    ]
    assert len({part["section"] for part in parts}) == 5
    assert max(part["n_turns"] for part in parts) < 30


def test_resolve_and_render_use_single_shuffle(spark):
    empty_df = spark.createDataFrame([], EVENTS_SCHEMA)
    assert explain_plan(render(resolve_messages(empty_df))).count("Exchange") == 1
    assert format_turns(spark, []) == []
