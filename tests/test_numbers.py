"""Test numeric parsing and decimal arithmetic against Python's exact arithmetic."""

import random
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col, when

from optionledger.functions import numbers
from optionledger.functions.numbers import MONEY
from tests import by_hand
from tests.support import evaluate, collect_rows, settings

EDGE_CASE_TEXTS = [
    *[
        None,
        "NaN",
        "Infinity",
        "1,234.50",
        "0x10",
        "1d",
        "\t1",
        "1\r",
        "\u0661",
        "\uff11",
    ],
    *["1.2345678905", "-1.2345678905", "0.0000000004999", "4.4e+02", "1E-10", "5e-10"],
    *[str(2**63 - 1), str(2**63), str(-(2**63)), str(-(2**63) - 1), "0" * 50 + "7"],
    *[
        "9" * 29,
        "9" * 30,
        "9" * 29 + ".9999999994",
        "9" * 29 + ".9999999995",
        "0." + "3" * 80,
    ],
    *[
        "1e28",
        "1e29",
        "0.001e31",
        "1e999999999",
        "1e-999999999",
        "0e50",
        "0.0e999999",
        "1e00001",
    ],
]


@pytest.fixture(params=["true", "false"], autouse=True)
def with_and_without_ansi(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def random_amounts(seed: int, count: int, digits: int = 38) -> list[Decimal]:
    """Generate amounts of varying magnitude to cover both the narrow and wide decimal code paths."""
    rng = random.Random(seed)
    limits = [
        10 ** rng.choice([1, 3, 12, 20, digits - 1, digits]) for _ in range(count)
    ]
    return [Decimal(f"{rng.randrange(1 - limit, limit)}e-9") for limit in limits]


def test_parsing_matches_reference(spark):
    tokens = ["", "0", "15", ".", "-", "+", "e", " ", "\n"]
    texts = (
        sorted({"".join(parts) for parts in product(tokens, repeat=5)})
        + EDGE_CASE_TEXTS
    )
    column = col("text")
    exprs = column, numbers.parse_whole(column), numbers.parse_amount(column)
    actual = evaluate(spark, "text string", zip(texts), *exprs)
    assert actual == [
        (text, by_hand.whole(text), by_hand.amount(text)) for text in texts
    ]


def test_sums_and_differences_preserve_decimal_scale(spark):
    pairs = [
        (a, b)
        for a, b in zip(random_amounts(1, 2000), random_amounts(2, 2000))
        if abs(Fraction(a)) + abs(Fraction(b)) < 10**29
    ]
    results = evaluate(
        spark,
        f"a {MONEY}, b {MONEY}",
        pairs,
        numbers.plus("a", "b"),
        numbers.minus("a", "b"),
    )
    assert results == [
        (Fraction(a) + Fraction(b), Fraction(a) - Fraction(b)) for a, b in pairs
    ]


def test_products_preserve_decimal_scale(spark):
    counts = [0, 1, -3, 10**11, 10**15, 2**63 - 1]
    pairs = [
        (a, n)
        for a in random_amounts(3, 500)
        for n in counts
        if abs(Fraction(a) * n) < 10**29
    ]
    results = evaluate(spark, f"a {MONEY}, n bigint", pairs, numbers.times("a", "n"))
    assert results == [(Fraction(a) * n,) for a, n in pairs]


def test_percentages_round_half_up_once(spark):
    rounding_ties = [
        Decimal(f"{sign}{int_part}.000000010")
        for sign in "+-"
        for int_part in (0, "9" * 29)
    ]
    values = random_amounts(4, 2000) + rounding_ties
    percents = (0, 35, 45, 100)
    exprs = [numbers.percent_of("a", percent) for percent in percents]
    assert evaluate(spark, f"a {MONEY}", zip(values), *exprs) == [
        tuple(by_hand.round_amount(Fraction(a) * percent / 100) for percent in percents)
        for a in values
    ]


def test_quotients_round_half_up_once(spark):
    pairs = [(a, n) for a in random_amounts(5, 500) for n in (1, 2, 3, 7, 10**12)]
    results = evaluate(spark, f"a {MONEY}, n bigint", pairs, numbers.divide("a", "n"))
    assert results == [(by_hand.round_amount(Fraction(a) / n),) for a, n in pairs]


def test_mean_avoids_double_rounding(spark):
    # The mean is 0.00001 / 20,001 = 0.499975e-9, which double rounding would turn into 1e-9.
    df = spark.range(20_001).select(when(col("id") == 0, "0.00001").otherwise("0"))
    assert collect_rows(df.toDF("a").agg(numbers.mean(col("a").cast(MONEY)))) == [(0,)]


def test_null_inputs_and_zero_divisors_return_null(spark):
    results = evaluate(
        spark,
        f"a {MONEY}, nothing {MONEY}, n bigint",
        [(Decimal(1), None, 0)],
        numbers.minus("a", "nothing"),
        numbers.times("nothing", "n"),
        numbers.percent_of("nothing", 45),
        numbers.divide("a", "n"),
        numbers.ratio("a", "n"),
    )
    assert results == [(None,) * 5]
