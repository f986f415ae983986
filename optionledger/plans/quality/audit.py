"""A deterministic vehicle sample that an auditor can reproduce without this library."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    row_number,
    sha2,
    substring,
)

from optionledger.functions import numbers
from optionledger.functions.text import null_if_empty
from optionledger.operators.joins import lookup
from optionledger.plans.extracts import read_sales
from optionledger.sources.scratch import materialize

# Hashes are uniform, so a hex prefix of this length splits a model evenly into 65,536 ranges.
_RANGE_DIGITS = 4


def vehicle_audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 100, at_least: int = 5
) -> DataFrame:
    """Sample the vehicles with the smallest SHA-256 VIN hashes, stratified by model.

    The sampling rate is 1 / `one_in`, with a minimum of `at_least` vehicles per model where
    available. `weight` is the number of vehicles that each sampled vehicle represents.
    """
    vehicles = materialize(
        read_sales(spark, data_dir, having=("vin",))
        .groupBy("vin")
        .agg(
            F.min(null_if_empty("model_text")).alias("model_text"),
            count("*").alias("sale_count"),
            F.sum("sales_price").alias("revenue"),
        )
    )
    vin_hash = sha2("vin", 256)
    vehicles = vehicles.withColumn("range", substring(vin_hash, 1, _RANGE_DIGITS))
    range_keys = ["model_text", "range"]

    # Use per-range counts to find the ranges that overlap the sample. Only those need sorting.
    model_window = Window.partitionBy("model_text")
    population = col("model_vehicles")
    sample_size = least(population, greatest(ceil(population / one_in), lit(at_least)))
    sampled_ranges = (
        vehicles.groupBy(range_keys)
        .count()
        .withColumn("model_vehicles", F.sum("count").over(model_window))
        .withColumn(
            "ahead", F.sum("count").over(model_window.orderBy("range")) - col("count")
        )
        .filter(col("ahead") < sample_size)
    )
    position = col("ahead") + row_number().over(
        Window.partitionBy(range_keys).orderBy(vin_hash)
    )
    return (
        lookup(vehicles, sampled_ranges, range_keys, "inner", match_nulls=True)
        .withColumns(
            {"position": position, "weight": numbers.ratio(population, sample_size)}
        )
        .filter(col("position") <= sample_size)
        .select(
            "vin", "model_text", "model_vehicles", "weight", "sale_count", "revenue"
        )
    )
