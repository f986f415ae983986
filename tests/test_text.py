"""Tests for text cleaning against a pure-Python reference implementation."""

from itertools import product

from pyspark.sql.functions import col

from optionledger.functions import text
from tests import by_hand
from tests.support import evaluate


def apply(spark, values, *functions):
    expressions = [function(col("value")) for function in functions]
    return evaluate(spark, "value string", zip(values), *expressions)


def test_whitespace_matches_unicode_definition():
    assert sorted(text.WHITE_SPACE) == sorted(by_hand.WHITE_SPACE)


def test_clean_handles_edge_cases(spark):
    expected = {
        None: None,
        "": None,
        "\n\n": None,
        "  ": "",
        "\nab\ncd": "ab",
        " \nab": "",
        "ab\rcd": "ab\rcd",
        "\t ab\u00a0": "ab",
        "\u200bab": "\u200bab",
        "a\u2028b\u2028": "a\u2028b",
    }
    assert apply(spark, expected, text.clean) == [
        (value,) for value in expected.values()
    ]


def test_cleaning_matches_reference_for_all_short_strings(spark):
    alphabet = [
        "",
        "a",
        "!",
        "~",
        " ",
        "\n",
        "\r",
        "\x00",
        "\x1f",
        "\x85",
        "é",
        "\u3000",
        "🚗",
    ]
    values = sorted({"".join(chars) for chars in product(alphabet, repeat=4)})
    values += [f"{space}a{space}" for space in by_hand.WHITE_SPACE]
    functions = (text.first_line, text.has_line, text.clean, text.clean_paragraph)
    assert apply(spark, values, *functions) == [
        (
            by_hand.first_line(value),
            by_hand.first_line(value) is not None,
            by_hand.clean(value),
            value.replace("\n", " ").strip(by_hand.WHITE_SPACE),
        )
        for value in values
    ]


def test_only_ascii_letters_change_case(spark):
    assert apply(spark, ["aZ9éßı"], text.ascii_upper) == [("AZ9éßı",)]
