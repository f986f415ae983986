"""Profit distribution within each model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    when,
)

from optionledger.functions import numbers
from optionledger.operators.costing import sum_columns
from optionledger.operators.joins import lookup
from optionledger.operators.ordering import SlicedWindow
from optionledger.plans.extracts import read_cost_rule, read_sales
from optionledger.sources.scratch import materialize

VEHICLE_PERCENTILES = (10, 50, 90, 99)
OPTION_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_SKETCH_ACCURACY = 1000
# Below this magnitude an amount has at most 15 digits, so it round-trips through a double.
_MAX_EXACT_DOUBLE = 1e6


def vehicle_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact nearest-rank percentiles of option profit per vehicle for each model."""
    sales = read_sales(spark, data_dir, having=("vin",))
    histogram = (
        read_cost_rule(spark, data_dir)
        .totals_per_sale(sales)
        .groupBy("model_text", "vin")
        .agg(*sum_columns("costed_revenue", "production_costs"))
        .withColumn("profit", numbers.minus("costed_revenue", "production_costs"))
        .dropna(subset="profit")
        .groupBy("model_text", "profit")
        .count()
    )
    profit_window = SlicedWindow(["model_text"], ["profit"])
    ranked = profit_window.with_running_sums(
        profit_window.slice(histogram), rank=col("count")
    )

    def percentile(percent: int) -> Column:
        reaches_rank = col("rank") * 100 >= col("rank_total") * percent
        return F.min(when(reaches_rank, col("profit"))).alias(f"p{percent}")

    return ranked.groupBy("model_text").agg(
        F.sum("count").alias("vehicles"),
        F.min("profit").alias("min_profit"),
        *map(percentile, VEHICLE_PERCENTILES),
        F.max("profit").alias("max_profit"),
    )


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of profit per option sold for each model, using a quantile sketch.

    Each result is an observed profit value within 0.1% of the target rank.
    """
    profits = read_cost_rule(spark, data_dir).apply(read_sales(spark, data_dir))
    profits = profits.select(
        "model_text", "profit", col("profit").cast("double").alias("estimate")
    )
    probabilities = [percent / 100 for percent in OPTION_PERCENTILES]
    estimates = materialize(
        profits.groupBy("model_text")
        .agg(
            count("estimate").alias("row_count"),
            percentile_approx("estimate", probabilities, _SKETCH_ACCURACY).alias(
                "estimate"
            ),
        )
        .filter(col("row_count") > 0)
        .withColumn("percentile", lit(list(OPTION_PERCENTILES)))
        .select("model_text", "row_count", inline(arrays_zip("percentile", "estimate")))
    )

    # The sketch stores doubles. Rescan the input only if an estimate may have lost precision.
    if estimates.filter(F.abs("estimate") >= _MAX_EXACT_DOUBLE).isEmpty():
        quantiles = estimates.withColumn("profit", col("estimate").cast(numbers.MONEY))
    else:
        join_keys = ["model_text", "estimate"]
        matched = lookup(
            profits, estimates.select(join_keys), join_keys, "semi", match_nulls=True
        )
        exact_profits = matched.groupBy(join_keys).agg(F.min("profit").alias("profit"))
        quantiles = lookup(estimates, exact_profits, join_keys, match_nulls=True)
    return quantiles.select("model_text", "percentile", "row_count", "profit")
