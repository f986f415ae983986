"""Compare option costs across models on the same platform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from optionledger.functions import numbers
from optionledger.operators import costing
from optionledger.operators.costing import SALES_KEYS
from optionledger.operators.joins import lookup
from optionledger.plans.extracts import read_costs, read_sales, read_vehicle_lines
from optionledger.sources.scratch import materialize


def platform_cost_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the potential saving for each sold option at its lowest cost on the same platform.

    Models on a platform share parts, so a cost difference is a purchasing opportunity. A model's
    cost is the mean over its distinct rows with a positive cost. Free options are included because
    they still incur production costs. Ties for the cheapest model are broken by name, ascending.
    """
    pair_costs = (
        costing.get_known_costs(read_costs(spark, data_dir))
        .filter(col("material_cost") > 0)
        .groupBy(*SALES_KEYS)
        .agg(numbers.mean("material_cost").alias("unit_cost"))
    )
    platforms = (
        read_vehicle_lines(spark, data_dir).filter(col("platform") != "").drop("brand")
    )
    platform_costs = materialize(lookup(pair_costs, platforms, ["model_text"], "inner"))

    part_keys = ["platform", "options_code"]
    candidate = struct(
        col("unit_cost").alias("lowest_cost"), col("model_text").alias("cheapest_model")
    )
    min_costs = (
        platform_costs.groupBy(part_keys)
        .agg(F.min(candidate).alias("best"))
        .select(*part_keys, "best.*")
    )
    above_min_cost = lookup(platform_costs, min_costs, part_keys).filter(
        col("unit_cost") > col("lowest_cost")
    )
    sale_counts = (
        read_sales(spark, data_dir)
        .groupBy(*SALES_KEYS)
        .agg(count("*").alias("sale_count"))
    )
    return (
        lookup(above_min_cost, sale_counts, SALES_KEYS, "inner")
        .withColumn("gap", numbers.minus("unit_cost", "lowest_cost"))
        .select(
            "platform",
            *SALES_KEYS,
            "unit_cost",
            "cheapest_model",
            "lowest_cost",
            "sale_count",
            numbers.times("gap", "sale_count").alias("saving"),
        )
    )
