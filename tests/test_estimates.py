"""Sketch-based jobs stay within their error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from optionledger.plans.demand import (
    approx_frequent_options,
    approx_vehicles_per_option,
)
from optionledger.plans.profit import approx_profit_quantiles
from optionledger.plans.profit.spread import OPTION_PERCENTILES
from tests.support import collect_rows, run_sql, write_file, write_tables

VEHICLES_SQL = """
    WITH sales AS (FROM {{sales}} WHERE vin <> '')
    SELECT level, name, count(*), count(DISTINCT vin)
    FROM (SELECT 'option' AS level, options_code AS name, vin FROM sales
          UNION ALL SELECT 'model', model_text, vin FROM sales
          UNION ALL SELECT 'total', NULL, vin FROM sales)
    WHERE name IS NOT NULL OR level = 'total'
    GROUP BY ALL
"""
PAIRS_SQL = """
    SELECT (model_text, options_code), count(*) FROM {{sales}}
    WHERE model_text IS NOT NULL AND options_code IS NOT NULL GROUP BY ALL
"""
PROFITS_SQL = """
    SELECT model_text, list_sort(list(profit)) FROM {{profit_rows}}
    WHERE profit IS NOT NULL GROUP BY ALL
"""


def test_approx_vehicle_counts_within_tolerance(spark, folder):
    exact = {row[:2]: row[2:] for row in run_sql(VEHICLES_SQL, folder).fetchall()}
    estimates = collect_rows(approx_vehicles_per_option(spark, folder))
    assert len(estimates) == len(exact)
    for level, name, sale_count, vehicle_count in estimates:
        assert sale_count == exact[level, name][0]
        assert vehicle_count == pytest.approx(exact[level, name][1], rel=0.05, abs=2)


def assert_frequent_pairs_within_bounds(spark, folder: str, one_in: int) -> None:
    exact = dict(run_sql(PAIRS_SQL, folder).fetchall())
    rows = collect_rows(approx_frequent_options(spark, folder, one_in))
    total = sum(exact.values())
    assert {row[:2] for row in rows} >= {
        pair for pair, n in exact.items() if n * one_in >= total
    }
    for model, code, estimate, total_sales in rows:
        assert total_sales == total and exact[model, code] >= total / one_in / 2
        assert 0 <= exact[model, code] - estimate <= total / one_in / 2


def test_frequent_pairs_within_error_bounds(spark, folder):
    assert_frequent_pairs_within_bounds(spark, folder, one_in=1000)


def test_finds_frequent_pair_skewed_across_files(spark, tmp_path):
    for file_index, count in enumerate([4, 4, 4, 28]):
        codes = ["uneven"] * count + [f"rare{index}" for index in range(100 - count)]
        sales = [("v", "1", code, "", "m", "1") for code in codes]
        write_file(
            tmp_path / "base_data.parquet" / f"{file_index}.parquet", "base_data", sales
        )
    assert_frequent_pairs_within_bounds(spark, str(tmp_path), one_in=10)


def test_percentiles_are_observed_values_within_rank_error(spark, folder):
    profits = dict(run_sql(PROFITS_SQL, folder).fetchall())
    estimates = collect_rows(approx_profit_quantiles(spark, folder))
    assert len(estimates) == len(profits) * len(OPTION_PERCENTILES)
    for model, percentile, count, profit in estimates:
        min_rank = bisect_left(profits[model], profit) + 1
        max_rank = bisect_right(profits[model], profit)
        target_rank = count * percentile / 100
        tolerance = count / 100 + 1
        assert count == len(profits[model]) and min_rank <= max_rank
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_percentiles_preserve_decimal_precision(spark, tmp_path):
    price = "-123456789012.123456789"
    folder = write_tables(tmp_path, base_data=[("v", "1", "o", "d", None, price)])
    assert {
        row[-1] for row in collect_rows(approx_profit_quantiles(spark, folder))
    } == {Decimal(price)}
