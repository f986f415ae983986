"""Codebook dictionary-encodes frequent strings, and all strings round-trip unchanged."""

import pytest

from optionledger.operators import codebook, joins
from optionledger.operators.codebook import Codebook
from tests.support import assert_same_rows, collect_rows

COLUMNS = ("code", "label")
FREQUENT_ROWS = [(1, "a", "bc")] * 30 + [(None, "ab", "c")] * 20 + [(2, "", "")] * 10
RARE_ROWS = [(number, "a", f"Größe {number}") for number in range(50)]
INCOMPLETE_ROWS = [(3, None, "bc"), (4, "a", None), (None, None, None)] * 40


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        FREQUENT_ROWS + RARE_ROWS + INCOMPLETE_ROWS, "n int, code string, label string"
    )


@pytest.mark.parametrize(
    ("limit", "left_out"),
    [
        (0, FREQUENT_ROWS + RARE_ROWS),
        (200, FREQUENT_ROWS + RARE_ROWS),
        (1000, RARE_ROWS),
        (100_000, []),
    ],
)
def test_encodes_most_frequent_values_within_broadcast_limit(
    rows, monkeypatch, limit, left_out
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    codec = Codebook.of(rows, COLUMNS, rows.count())
    encoded_df = codec.encode(rows)
    assert_same_rows(
        collect_rows(encoded_df.dropna(subset=COLUMNS).select(rows.columns)), left_out
    )
    assert_same_rows(
        collect_rows(codec.decode(encoded_df).select(rows.columns)), collect_rows(rows)
    )


@pytest.mark.parametrize("sampled", [0, 20])
def test_round_trip_preserves_unsampled_values(rows, monkeypatch, sampled):
    monkeypatch.setattr(codebook, "_SAMPLED_ROWS", sampled)
    codec = Codebook.of(rows, COLUMNS, rows.count())
    decoded_df = codec.decode(codec.encode(rows).repartition(3))
    assert_same_rows(collect_rows(decoded_df.select(rows.columns)), collect_rows(rows))
