"""Cost list coverage reports, including missing costs and duplicate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from optionledger.functions import numbers
from optionledger.operators import costing
from optionledger.operators.costing import COST_KEYS, SALES_KEYS
from optionledger.operators.joins import lookup
from optionledger.plans.extracts import (
    count_vehicles,
    read_cost_rule,
    read_costs,
    read_sales,
)


def average_cost_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's mean cost over distinct rows, the fallback cost for unlisted models."""
    costs = read_costs(spark, data_dir, check_all=True)
    return (
        costs.dropna(subset="option_code")
        .groupBy(costs.columns)
        .count()
        .groupBy("option_code")
        .agg(
            F.sum("count").alias("cost_rows"),
            count("*").alias("distinct_rows"),
            count_distinct("model").alias("models"),
            numbers.mean("material_cost").alias("average_cost"),
            F.min("material_cost").alias("min_cost"),
            F.max("material_cost").alias("max_cost"),
        )
    )


def cost_gap_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List model-option pairs with paid sales but no matching cost, and the affected revenue.

    `gap` gives the reason: `no_code`, `cost_empty`, `other_models` or `unknown_code`.
    """
    sales_totals = (
        read_sales(spark, data_dir)
        .filter(costing.has_positive_price())
        .groupBy(*SALES_KEYS)
        .agg(
            count("*").alias("sale_count"),
            count_vehicles(),
            F.sum("sales_price").alias("revenue"),
        )
    )
    costs = costing.rename_to_sales_keys(read_costs(spark, data_dir))
    cost_counts = costs.groupBy(*SALES_KEYS).agg(count("material_cost").alias("costs"))
    listed_codes = costs.groupBy("options_code").agg(lit(True).alias("code_listed"))
    gap_reason = (
        when(isnull("options_code"), "no_code")
        .when(isnotnull("costs"), "cost_empty")
        .when(col("code_listed"), "other_models")
        .otherwise("unknown_code")
    )
    uncosted = sales_totals.join(cost_counts, list(SALES_KEYS), "left").filter(
        zeroifnull("costs") == 0
    )
    return lookup(uncosted, listed_codes, ["options_code"]).select(
        *SALES_KEYS, gap_reason.alias("gap"), "sale_count", "vehicles", "revenue"
    )


def cost_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate cost keys and the rows and revenue their fan-out adds to the profit table."""
    conflicts = (
        read_costs(spark, data_dir)
        .dropna(subset=COST_KEYS)
        .groupBy(*COST_KEYS)
        .agg(
            count("*").alias("cost_rows"),
            count_distinct("material_cost").alias("distinct_costs"),
            F.min("material_cost").alias("min_cost"),
            F.max("material_cost").alias("max_cost"),
        )
        .filter(col("cost_rows") > 1)
    )
    sales_totals = _per_pair(read_sales(spark, data_dir)).withColumnsRenamed(
        dict(zip(SALES_KEYS, COST_KEYS))
    )
    duplicate_count = col("cost_rows") - 1
    return (
        conflicts.join(sales_totals, list(COST_KEYS), "left")
        .fillna({"sale_count": 0})
        .withColumn("extra_rows", col("sale_count") * duplicate_count)
        .withColumn(
            "extra_revenue", numbers.or_zero(numbers.times("revenue", duplicate_count))
        )
        .drop("revenue")
    )


def free_option_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the material cost of free options, which the cost rule books as zero."""
    free_options = _per_pair(
        read_sales(spark, data_dir).filter(~costing.has_positive_price())
    )
    return (
        read_cost_rule(spark, data_dir)
        .with_mean_costs(free_options)
        .select(
            *free_options.columns, coalesce("pair_cost", "code_cost").alias("unit_cost")
        )
        .withColumn("hidden_cost", numbers.times("unit_cost", "sale_count"))
    )


def _per_pair(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*SALES_KEYS).agg(
        count("*").alias("sale_count"), F.sum("sales_price").alias("revenue")
    )
