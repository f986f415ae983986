"""Market basket analysis of options bought together."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    size,
    sort_array,
    split,
    xxhash64,
)

from optionledger.functions import numbers
from optionledger.operators.cooccurrence import count_pairs
from optionledger.operators.costing import sum_columns
from optionledger.operators.itemsets import frequent_itemsets
from optionledger.operators.joins import lookup
from optionledger.plans.extracts import read_sales
from optionledger.sources.scratch import materialize

_SEPARATOR = "+"


def option_pair_lift(
    spark: SparkSession, data_dir: str, min_vehicles: int = 5
) -> DataFrame:
    """Find option pairs that co-occur on at least `min_vehicles` vehicles, as bundle candidates.

    `lift` is the ratio of observed co-occurrences to those expected under independence.
    """
    vehicle_options = _read_vehicle_options(spark, data_dir)
    total_vehicles = vehicle_options.agg(count_distinct("vin")).scalar().cast("double")
    marginal_product = col("vehicles_a").cast("double") * col("vehicles_b")
    return (
        count_pairs(
            vehicle_options, basket="vin", item="options_code", at_least=min_vehicles
        )
        .toDF("code_a", "code_b", "vehicles", "vehicles_a", "vehicles_b")
        .withColumn("lift", col("vehicles") * total_vehicles / marginal_product)
    )


def frequent_option_bundles(
    spark: SparkSession,
    data_dir: str,
    min_vehicles: int = 30,
    support_denominator: int = 1000,
) -> DataFrame:
    """Find all frequent itemsets of two or more options.

    An itemset needs at least `min_vehicles` vehicles and a support of `1 / support_denominator`
    or more. This bounds the number of frequent codes at `support_denominator` times the mean
    number of codes per vehicle, regardless of sales volume.
    """
    vehicle_options = _read_vehicle_options(spark, data_dir)
    total_vehicles = vehicle_options.agg(count_distinct("vin")).first()[0]
    min_count = max(min_vehicles, math.ceil(total_vehicles / support_denominator))
    return frequent_itemsets(
        vehicle_options, basket="vin", item="options_code", at_least=min_count
    ).select(
        _format_itemset(col("items")).alias("bundle"),
        size("items").alias("bundle_size"),
        col("baskets").alias("vehicles"),
        numbers.ratio("baskets", lit(total_vehicles)).alias("support"),
    )


def common_configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the complete option sets shared by multiple vehicles of a model, and their revenue.

    An additive checksum first filters out unique configurations, such as a placeholder VIN with a
    very large number of options, without collecting their codes. `collect_list` runs only on the
    remaining vehicles, and the final grouping uses the exact configuration string.
    """
    vehicle_keys = ["model_text", "vin"]
    options = materialize(
        read_sales(spark, data_dir, having=(*vehicle_keys, "options_code"))
        .groupBy(*vehicle_keys, "options_code")
        .agg(F.sum("sales_price").alias("revenue"))
    )
    # Codes may contain the separator, so split them to give equal strings equal checksums.
    code_part = explode(split("options_code", rf"\{_SEPARATOR}"))
    checksums = materialize(
        options.withColumn("part", code_part)
        .groupBy(vehicle_keys)
        .agg(F.sum(xxhash64("part").cast("decimal(19,0)")).alias("checksum"))
    )
    checksum_keys = ["model_text", "checksum"]
    duplicate_checksums = (
        checksums.groupBy(checksum_keys).count().filter(col("count") > 1)
    )
    configurations = (
        lookup(
            options,
            lookup(checksums, duplicate_checksums, checksum_keys, "semi"),
            vehicle_keys,
            "semi",
        )
        .groupBy(vehicle_keys)
        .agg(
            _format_itemset(collect_list("options_code")).alias("configuration"),
            *sum_columns("revenue"),
        )
        .groupBy("model_text", "configuration")
        .agg(count("*").alias("vehicles"), *sum_columns("revenue"))
        .filter(col("vehicles") > 1)
    )
    return (
        lookup(configurations, checksums.groupBy("model_text").count(), ["model_text"])
        .withColumn("share", numbers.ratio("vehicles", "count"))
        .select("model_text", "configuration", "vehicles", "share", "revenue")
    )


def _read_vehicle_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (VIN, option code) pairs in the sales."""
    columns = ("vin", "options_code")
    return materialize(
        read_sales(spark, data_dir, having=columns).select(*columns).distinct()
    )


def _format_itemset(codes: Column) -> Column:
    return array_join(sort_array(codes), _SEPARATOR)
