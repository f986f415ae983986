"""Profit variance analysis between the previous load and the current extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from optionledger.functions import numbers
from optionledger.operators import layers
from optionledger.operators.costing import SALES_KEYS, CostRule, sum_columns
from optionledger.plans.extracts import read_cost_rule, read_sales
from optionledger.sources.catalog import COSTS, SALES
from optionledger.sources.inputs import read_table
from optionledger.sources.scratch import materialize

_MEASURES = {
    "rows": "row_count",
    "uncosted": "uncosted_rows",
    "revenue": "revenue",
    "profit": "profit",
}


def profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each model's profit change since the raw layer was loaded into six effects.

    Options sold in only one load count under `added_options` or `dropped_options`. For options sold
    in both, `volume_effect` is the change in row count valued at the old profit per row, and
    `price_effect` and `cost_effect` are the changes due to mean price and mean cost at the new
    volume. An option missing a cost in either load is not comparable, so its entire change is
    attributed to `coverage_effect`. The six effects sum exactly to the model's profit change.
    """
    old_sales, old_costs = (
        layers.raw_to_structured(read_table(spark, data_dir, source.raw_table), source)
        for source in (SALES, COSTS)
    )
    before_df = _aggregate_pair_measures(
        CostRule.of(materialize(old_costs)), old_sales, "before"
    )
    after_df = _aggregate_pair_measures(
        read_cost_rule(spark, data_dir), read_sales(spark, data_dir), "after"
    )
    measures = [
        f"{name}_{suffix}" for name in _MEASURES for suffix in ("before", "after")
    ]
    is_added = isnull("rows_before")
    is_dropped = isnull("rows_after")
    uncosted_count = col("uncosted_before") + col("uncosted_after")
    is_comparable = uncosted_count == 0

    def scale_to_new_volume(name: str) -> Column:
        return numbers.divide(
            numbers.times(f"{name}_before", "rows_after"), "rows_before"
        )

    pairs = (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy(*SALES_KEYS)
        .agg(*sum_columns(*measures))
        .withColumns(
            {name: numbers.or_zero(name) for name in ("profit_before", "profit_after")}
        )
        .withColumns(
            {
                f"{name}_scaled": scale_to_new_volume(name)
                for name in ("revenue", "profit")
            }
        )
        .withColumns(
            {
                "change": numbers.minus("profit_after", "profit_before"),
                "price": numbers.minus("revenue_after", "revenue_scaled"),
                "margin": numbers.minus("profit_after", "profit_scaled"),
            }
        )
    )
    bridge_columns = {
        "profit_before": col("profit_before"),
        "volume_effect": when(is_comparable, numbers.minus("change", "margin")),
        "price_effect": when(is_comparable, col("price")),
        "cost_effect": when(is_comparable, numbers.minus("margin", "price")),
        "coverage_effect": when(uncosted_count > 0, col("change")),
        "added_options": when(is_added, col("change")),
        "dropped_options": when(is_dropped, col("change")),
        "profit_after": col("profit_after"),
    }
    return pairs.groupBy("model_text").agg(
        *[
            numbers.or_zero(F.sum(value)).alias(name)
            for name, value in bridge_columns.items()
        ]
    )


def _aggregate_pair_measures(
    cost_rule: CostRule, sales: DataFrame, suffix: str
) -> DataFrame:
    """Aggregate one load's `_MEASURES` per model-option pair, appending `suffix` to their names."""
    totals = cost_rule.totals_per_pair(sales)
    return totals.select(
        *SALES_KEYS,
        *[
            col(source_col).alias(f"{name}_{suffix}")
            for name, source_col in _MEASURES.items()
        ],
    )
