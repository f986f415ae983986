"""Tests for the error tables and replay of rejected rows. All invalid records are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from optionledger.jobs import JOBS
from optionledger.plans.ingest import quarantine
from optionledger.sources.catalog import CORE_SOURCES, COSTS, NAMEPLATES, SALES
from optionledger.sources.store import TableStore
from tests import by_hand
from tests.support import assert_same_rows, read_rows, collect_rows, write_tables


def has_missing_field(content: str, keys) -> bool:
    return any(by_hand.first_line(by_hand.scalar(content, key)) is None for key in keys)


REJECTION_RULES = {
    SALES: (
        lambda content: has_missing_field(content, ["VIN", "Sales_Price"]),
        "single col or multiple cols having null",
    ),
    COSTS: (
        lambda content: "\n" in (by_hand.scalar(content, "Option_Desc") or ""),
        "column contains newline char",
    ),
    NAMEPLATES: (
        lambda content: has_missing_field(content, NAMEPLATES.headers),
        "masterdata row contains null column",
    ),
}


@pytest.mark.parametrize("source", CORE_SOURCES, ids=lambda source: source.name)
def test_error_tables_contain_invalid_rows_with_reason_and_timestamp(
    spark, source, folder
):
    is_invalid, reason = REJECTION_RULES[source]
    errors = collect_rows(JOBS[source.error_table](spark, folder))
    contents = [row["content"] for row in read_rows(folder, source.raw_table)]
    assert sorted(text for text, _ in errors) == sorted(
        f"{content}|{reason}" for content in contents if is_invalid(content)
    )
    [load_time] = {load_time for _, load_time in errors}
    assert datetime.now(UTC) - load_time.replace(tzinfo=UTC) < timedelta(minutes=5)


@pytest.mark.parametrize(
    ("source", "record"),
    [(SALES, {"VIN": "v", "Sales_Price": "NaN"}), (COSTS, {"Material_Cost": " "})],
    ids=["sales", "costs"],
)
def test_structured_table_job_fails_on_unparseable_number(
    spark, tmp_path, source, record
):
    folder = write_tables(tmp_path, **{source.raw_table: [(json.dumps(record),)]})
    with pytest.raises(Exception, match="Unreadable"):
        JOBS[source.structured_table](spark, folder)


def test_replay_recovers_only_rows_fixed_by_key_normalization(spark, tmp_path):
    recoverable = [
        {"vin": " a ", "Sales_Price": "1", "MODEL_TEXT ": "m"},
        {"\ufeffVIN": "b", "Vin": "second", " sales_price": "2"},
    ]
    missing_vin = [
        {"VIN": "", "vin": "c", "Sales_Price": "3"},
        {"VIN": None, "vin": "d", "Sales_Price": "4"},
        {"VıN": "e", "V_IN": "e", "Sales_Price": "5"},
    ]
    unparseable = {"vin": "f", "Sales_Price": "n/a"}
    valid = {"VIN": "g", "Sales_Price": "7", "model_text": "m"}
    contents = [
        json.dumps(record)
        for record in (*recoverable, *missing_vin, unparseable, valid)
    ]
    folder = write_tables(
        tmp_path / "in", base_data_raw=zip([*contents, '{"vin": "h"'])
    )

    recovered_df = quarantine.error_rows_replay(spark, folder, str(tmp_path / "out"))
    assert_same_rows(
        collect_rows(recovered_df),
        [
            (contents[0], "a", None, None, None, "m", 1),
            (contents[1], "b", *[None] * 4, 2),
        ],
    )
    rejected_df = TableStore(spark, str(tmp_path / "out")).read(
        quarantine.STILL_REJECTED
    )
    assert {text for text, _ in collect_rows(rejected_df)} == {
        *(
            f"{content}|{SALES.missing_reason}"
            for content in [*contents[2:5], '{"vin": "h"']
        ),
        f"{contents[5]}|number is not readable",
    }


def test_replay_matches_reference(spark, folder):
    def get_field_lenient(content: str, header: str) -> str | None:
        keys = list(json.loads(content))
        matches = [
            key for key in keys if key.strip(" \ufeff").lower() == header.lower()
        ]
        return by_hand.scalar(
            content, header if header in keys else next(iter(matches), header)
        )

    parsers = [by_hand.clean, by_hand.whole, *[by_hand.clean] * 3, by_hand.amount]
    is_rejected = REJECTION_RULES[SALES][0]
    expected = []
    for content in (row["content"] for row in read_rows(folder, SALES.raw_table)):
        if is_rejected(content) and by_hand.members(content):
            fields = [
                by_hand.first_line(get_field_lenient(content, header))
                for header in SALES.headers
            ]
            values = [parse(field) for parse, field in zip(parsers, fields)]
            if fields[0] and fields[-1] and values.count(None) == fields.count(None):
                expected.append((content, *values))
    assert expected
    assert_same_rows(
        collect_rows(quarantine.error_rows_replay(spark, folder)), expected
    )


def test_feed_error_table_preserves_original_rows(spark, tmp_path, odd_dir):
    routed_df = quarantine.feed_structured_with_quarantine(
        spark, odd_dir, str(tmp_path)
    )
    errors_df = TableStore(spark, str(tmp_path)).read(quarantine.FEED_ERROR)
    assert errors_df.columns[-3:] == ["content", "reason", "load_ts"]
    assert errors_df.count() == routed_df.filter("route != 'valid'").count()
    input_rows = {tuple(row.values()) for row in read_rows(odd_dir, SALES.feed_table)}
    assert {row[:4] for row in collect_rows(errors_df)} <= input_rows
