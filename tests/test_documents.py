"""Test JSON parsing against Python's `json` module. The malformed documents are synthetic."""

import random

from pyspark.sql.functions import col, lit

from optionledger.functions import documents
from optionledger.plans.ingest import (
    base_data_error,
    base_data_structured,
    json_lines_to_raw,
)
from optionledger.plans.quality import error_breakdown
from tests import by_hand
from tests.support import evaluate, collect_rows, write_tables

KEYS = ["a", "b"]

EXAMPLES = [
    '{"a": "x", "b": "y"}',
    '{"a":"é 🚗","b":"[1]"}',
    '{"b": "y", "a": ""}',
    '{"a": "first", "a": "second", "A": "other"}',
    '{"a": null, "a": "second", "b": null}',
    '{"a": "say \\"hi\\": 1", "b": "back\\\\slash\\n\\u00e9"}',
    '{"a": 1.50, "b": 12345678901234567890.123456789}',
    '{"a": -0, "b": 1E+2}',
    '{"a": true, "b": false}',
    '{"a": [1, "x"], "b": {"a": "inner"}}',
    '{"c": {"a": "inner"}, "1": 2, "b": "{}"}',
    ' {\n"a"\t:\r"x" } ',
    '{"a": "x"} trailing',
    '{"a": "x"}{"a": "y"}',
    '{"a": "x"},{"a": "y"}',
    '{"a": "x"},{"a": "y"}]',
    '{"a": "x"},null] junk',
    '{"a": "x"}]',
    '{"a": "x",}',
    "{'a': 'x'}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": "raw\ttab"}',
    '[{"a": "x"}]',
    '"a"',
    "null",
    "{}",
    "",
]


def assert_matches_reference_parser(spark, texts):
    column = col("text")
    exprs = (
        column,
        documents.is_object(documents.parse(column)),
        documents.scalars(column, KEYS),
    )
    assert evaluate(spark, "text string", zip(texts), *exprs) == [
        (
            text,
            by_hand.members(text) is not None,
            tuple(by_hand.scalar(text, key) for key in KEYS),
        )
        for text in texts
    ]


def test_examples_match_reference(spark):
    assert_matches_reference_parser(spark, EXAMPLES)


def test_truncated_documents_match_reference(spark):
    assert_matches_reference_parser(
        spark, [text[:end] for text in EXAMPLES for end in range(len(text))]
    )


def test_single_character_mutations_match_reference(spark):
    rng, texts = random.Random(1), []
    for text in rng.choices(EXAMPLES[:12], k=6000):
        pos = rng.randrange(len(text))
        character = rng.choice(["", *'"\\{}[]:, 1-.en'])
        texts.append(text[:pos] + character + text[pos + rng.randrange(2) :])
    assert_matches_reference_parser(spark, texts)


def test_extracts_keys_with_special_characters(spark):
    keys = ['size "in"', "a.b"]
    texts = [
        '{"size \\"in\\"": "19", "a.b": "x"}',
        '{"size \\"in\\"": "19", "a_b": "x"}',
    ]
    actual = evaluate(
        spark, "text string", zip(texts), documents.scalars(col("text"), keys)
    )
    assert actual == [(("19", "x"),), (("19", None),)]


def test_string_returns_null_for_non_string_values(spark):
    texts = [
        '{"a": "7"}',
        '{"a": ""}',
        '{"a": 7}',
        '{"a": true}',
        '{"a": ["7"]}',
        '{"a": null}',
    ]
    string_col = documents.string(documents.parse(col("text")), lit("a"))
    assert evaluate(spark, "text string", zip(texts), string_col) == [
        ("7",),
        ("",),
        *[(None,)] * 4,
    ]


def test_parses_large_documents_without_truncation(spark):
    long_text = '\\"x: 1' * 100_000
    many_members = '"k": 1, ' * 20_000
    assert_matches_reference_parser(
        spark,
        [
            f'{{"a": "{"x" * 500_000}", "b": "y"}}',
            f'{{"a": "{long_text}", {many_members}"b": 1.50}}',
        ],
    )


def test_all_json_readers_reject_trailing_array_fragments(spark, tmp_path):
    record = '{"VIN": "a", "Sales_Price": "1", "content": "x"}'
    fragments = [f"{record},{record}]", f"{record},null] junk"]
    lines = [(file_id, 1, line) for file_id, line in enumerate([record, *fragments])]
    folder = write_tables(
        tmp_path, base_data_raw=zip([record, *fragments]), staged_lines=lines
    )
    assert base_data_structured(spark, folder).count() == 1
    assert base_data_error(spark, folder).count() == 2
    assert collect_rows(error_breakdown(spark, folder)) == [
        ("base_data", "*", "invalid_json", 2, 2)
    ]
    assert collect_rows(json_lines_to_raw(spark, folder)) == [(0, "x")]
