"""Option profit at list price, and the revenue lost to discounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from optionledger.functions import numbers
from optionledger.operators import costing
from optionledger.operators.costing import SALES_KEYS
from optionledger.plans.extracts import read_cost_rule, read_list_prices, read_sales


def list_price_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the paid sales of each option with its latest list price and its cost.

    Returns one row per model/option pair with a paid sale, with nulls if it has no list price. The
    list price is the highest positive price in the pair's latest `period`. `discount` is revenue at
    list price minus actual revenue, and `discount_rate` is the discount as a fraction of revenue at
    list price. `list_profit` is the list price minus `unit_cost`, which is the pair's mean known
    cost, falling back to the mean for its option code.
    """
    latest_prices = (
        read_list_prices(spark, data_dir)
        .filter(col("list_price") > 0)
        .groupBy(*SALES_KEYS)
        .agg(F.max(struct("period", "list_price")).alias("latest"))
        .select(*SALES_KEYS, "latest.*")
    )
    sales_totals = (
        read_sales(spark, data_dir)
        .filter(costing.has_positive_price())
        .groupBy(*SALES_KEYS)
        .agg(count("*").alias("sale_count"), F.sum("sales_price").alias("revenue"))
    )
    return (
        read_cost_rule(spark, data_dir)
        .with_mean_costs(sales_totals.join(latest_prices, list(SALES_KEYS), "left"))
        .withColumn("unit_cost", coalesce("pair_cost", "code_cost"))
        .withColumn("at_list_price", numbers.times("list_price", "sale_count"))
        .withColumn("discount", numbers.minus("at_list_price", "revenue"))
        .select(
            *latest_prices.columns,
            "unit_cost",
            numbers.minus("list_price", "unit_cost").alias("list_profit"),
            "sale_count",
            "revenue",
            "discount",
            numbers.ratio("discount", "at_list_price").alias("discount_rate"),
        )
    )
