"""Distribution drift between the current sales extract and the previous load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, grouping, lit, when

from optionledger.functions import numbers
from optionledger.operators import layers
from optionledger.operators.costing import SALES_KEYS, sum_columns
from optionledger.operators.joins import lookup
from optionledger.operators.ordering import SlicedWindow
from optionledger.plans.extracts import read_sales
from optionledger.sources.catalog import SALES
from optionledger.sources.inputs import read_table
from optionledger.sources.scratch import materialize

_GROUP_KEY = ("level", "model_text")
_SIDES = ("before", "after")


def sales_drift_between_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in prices and option mix against the raw layer, per model and overall.

    This catches exports that look valid but are wrong, such as prices in cents. `price_distance`
    is the Kolmogorov-Smirnov statistic: the largest gap between the cumulative price distributions.
    `mix_distance` is the total variation distance: the fraction of sales whose option code would
    have to change for the mixes to match. Both are exact, and null if either load has no sales.
    """
    previous_sales = layers.raw_to_structured(
        read_table(spark, data_dir, SALES.raw_table), SALES
    )
    is_new = col("is_new")
    counts = materialize(
        previous_sales.withColumn("is_new", lit(False))
        .union(read_sales(spark, data_dir).withColumn("is_new", lit(True)))
        .groupBy(*SALES_KEYS, "sales_price")
        .agg(count_if(~is_new).alias("before"), count_if(is_new).alias("after"))
    )

    price_window = SlicedWindow(_GROUP_KEY, ["sales_price"])
    price_histogram = price_window.slice(_build_histogram(counts, "sales_price"))
    price_drift = materialize(
        price_window.with_running_sums(
            price_histogram, **{side: col(side) for side in _SIDES}
        )
        .groupBy(*_GROUP_KEY, "before_total", "after_total")
        .agg(F.max(_absolute_difference()).alias("price_distance"))
    )
    return (
        lookup(
            _build_histogram(counts, "options_code"),
            price_drift,
            _GROUP_KEY,
            match_nulls=True,
        )
        .groupBy(price_drift.columns)
        .agg((F.sum(_absolute_difference()) / 2).alias("mix"))
        .select(
            *_GROUP_KEY,
            *[col(f"{side}_total").alias(f"sales_{side}") for side in _SIDES],
            "price_distance",
            # Cap at 1, since rounding error can push the sum slightly above it.
            when(col("mix") > 1, 1.0).otherwise(col("mix")).alias("mix_distance"),
        )
    )


def _build_histogram(counts: DataFrame, column: str) -> DataFrame:
    """Count the sales in both loads for each value of `column`, per model and overall."""
    level = when(grouping("model_text") == 0, "model").otherwise("total")
    grouped = counts.groupingSets(
        [["model_text", column], [column]], "model_text", column
    )
    return grouped.agg(level.alias("level"), *sum_columns(*_SIDES))


def _absolute_difference() -> Column:
    before, after = (numbers.ratio(side, f"{side}_total") for side in _SIDES)
    return F.abs(before - after)
