"""Revenue, cost and profit aggregated by vehicle, by option and along the brand hierarchy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, isnotnull, struct, when

from optionledger.functions import numbers
from optionledger.functions.text import null_if_empty
from optionledger.operators.costing import sum_columns
from optionledger.operators.joins import lookup
from optionledger.plans.extracts import (
    count_vehicles,
    read_cost_rule,
    read_sales,
    read_vehicle_lines,
)

UNMAPPED = "(unmapped)"

_COUNT_COLUMNS = ("row_count", "uncosted_rows")
_AMOUNT_COLUMNS = ("revenue", "production_costs", "profit")
_SUM_COLUMNS = ("revenue", "costed_revenue", "production_costs")
_MEASURES = (*_COUNT_COLUMNS, *_SUM_COLUMNS)


def profit_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate option revenue, cost and profit per vehicle.

    `model_text` is the most frequent model; `models` above 1 flags a vehicle reported under
    multiple models. `margin` is profit divided by the revenue of the rows that have a cost.
    """
    sales = read_sales(spark, data_dir, having=("vin",))
    return (
        read_cost_rule(spark, data_dir)
        .totals_per_sale(sales)
        .groupBy("vin", null_if_empty("model_text").alias("model"))
        .agg(*sum_columns(*_MEASURES))
        .groupBy("vin")
        .agg(
            _most_frequent("model").alias("model_text"),
            count("model").alias("models"),
            *sum_columns(*_MEASURES),
        )
        .transform(_with_profit_and_margin)
    )


def profit_per_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each option code across vehicles and models, with its most frequent description."""
    sales = read_sales(spark, data_dir)
    totals = (
        read_cost_rule(spark, data_dir)
        .totals_per_pair(sales, "option_desc")
        .groupBy("options_code", null_if_empty("option_desc").alias("description"))
        .agg(*sum_columns(*_MEASURES))
        .groupBy("options_code")
        .agg(
            _most_frequent("description").alias("option_desc"), *sum_columns(*_MEASURES)
        )
    )
    vehicle_counts = sales.groupBy("options_code").agg(count_vehicles())
    return (
        totals.unionByName(vehicle_counts, allowMissingColumns=True)
        .groupBy("options_code")
        .agg(
            F.max("option_desc").alias("option_desc"),
            *sum_columns(*_MEASURES, "vehicles"),
        )
        .select(
            "options_code", "option_desc", *_COUNT_COLUMNS, "vehicles", *_SUM_COLUMNS
        )
        .transform(_with_profit_and_margin)
    )


def profit_rollup_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up profit by model, platform and brand, with a grand total.

    A model with multiple master data rows uses the first brand and platform in sort order, so the
    join never double-counts revenue. Models without master data appear under `(unmapped)`.
    """
    sales = read_sales(spark, data_dir)
    measures = ("row_count", *_AMOUNT_COLUMNS)
    totals = (
        read_cost_rule(spark, data_dir)
        .totals_per_pair(sales)
        .select("model_text", *measures)
    )
    vehicles = sales.select("model_text", "vin").distinct()
    vehicle_lines = read_vehicle_lines(spark, data_dir)
    level = (
        when(grouping("brand") == 1, "total")
        .when(grouping("platform") == 1, "brand")
        .when(grouping("model_text") == 1, "platform")
        .otherwise("model")
    )
    return (
        lookup(
            totals.unionByName(vehicles, allowMissingColumns=True),
            vehicle_lines,
            ["model_text"],
        )
        .fillna(UNMAPPED, ["brand", "platform"])
        .rollup("brand", "platform", "model_text")
        .agg(level.alias("level"), count_vehicles(), *sum_columns(*measures))
        .select(
            "level",
            "brand",
            "platform",
            "model_text",
            "row_count",
            "vehicles",
            *_AMOUNT_COLUMNS,
        )
    )


def _most_frequent(column: str) -> Column:
    """Return the non-null mode by `row_count` (smallest on ties). Expects one row per value."""
    sort_key = struct(-col("row_count"), column)
    return F.min(when(isnotnull(column), sort_key))[column]


def _with_profit_and_margin(totals: DataFrame) -> DataFrame:
    return (
        totals.withColumn("profit", numbers.minus("costed_revenue", "production_costs"))
        .withColumn("margin", numbers.ratio("profit", "costed_revenue"))
        .drop("costed_revenue")
    )
