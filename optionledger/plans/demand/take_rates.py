"""Take rates and vehicle counts per option."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    when,
)

from optionledger.functions import numbers
from optionledger.operators.costing import SALES_KEYS, has_positive_price
from optionledger.operators.joins import lookup
from optionledger.plans.extracts import read_sales
from optionledger.sources.scratch import materialize

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def option_take_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each model's vehicles with each option, and how many paid for it."""
    # Also count each sale under an empty sentinel code to get the model's total vehicle count.
    codes = array_distinct(array(lit(""), coalesce("options_code", lit(""))))
    counts = materialize(
        read_sales(spark, data_dir, having=("vin", "model_text"))
        .withColumn("options_code", explode(codes))
        .groupBy(*SALES_KEYS, "vin")
        .agg(bool_or(has_positive_price()).alias("paid"))
        .groupBy(*SALES_KEYS)
        .agg(count("*").alias("vehicles"), count_if("paid").alias("paid_vehicles"))
    )
    is_model_total = col("options_code") == ""
    model_totals = counts.filter(is_model_total).select(
        "model_text", col("vehicles").alias("model_vehicles")
    )
    return lookup(
        counts.filter(~is_model_total), model_totals, ["model_text"]
    ).withColumn("take_rate", numbers.ratio("vehicles", "model_vehicles"))


def approx_vehicles_per_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts per option code, per model and overall, in one pass."""
    level = (
        when(grouping("options_code") == 0, "option")
        .when(grouping("model_text") == 0, "model")
        .otherwise("total")
    )
    # An all-null row guarantees a grand total row on empty input without affecting any count.
    null_row = spark.range(1).select()
    return (
        read_sales(spark, data_dir, having=("vin",))
        .unionByName(null_row, allowMissingColumns=True)
        .groupingSets(
            [["options_code"], ["model_text"], []], "options_code", "model_text"
        )
        .agg(
            level.alias("level"),
            count("vin").alias("sale_count"),
            hll_sketch_estimate(hll_sketch_agg("vin", _SKETCH_BITS)).alias("vehicles"),
        )
        .select("level", coalesce(*SALES_KEYS).alias("name"), "sale_count", "vehicles")
        .filter(isnotnull("name") | (col("level") == "total"))
    )


def approx_frequent_options(
    spark: SparkSession, data_dir: str, support_denominator: int = 1000
) -> DataFrame:
    """Find the model-option pairs that account for at least `1 / support_denominator` of sales.

    The counts are exact. Partial aggregation shuffles only one row per task and pair, so a sketch
    would offer little benefit.
    """
    sales = read_sales(spark, data_dir).dropna(subset=SALES_KEYS)
    counts = materialize(sales.groupBy(*SALES_KEYS).agg(count("*").alias("sale_count")))
    return counts.withColumn(
        "total_sales", counts.agg(F.sum("sale_count")).scalar()
    ).filter(col("sale_count") * support_denominator >= col("total_sales"))
