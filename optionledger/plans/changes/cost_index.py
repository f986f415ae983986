"""Track how cost revisions change the material cost of each model's sold options over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    struct,
    zeroifnull,
)

from optionledger.functions import numbers
from optionledger.functions.times import utc_date
from optionledger.operators import costing
from optionledger.operators.costing import SALES_KEYS, sum_columns
from optionledger.operators.joins import lookup
from optionledger.plans.changes.costs import build_cost_intervals
from optionledger.plans.extracts import read_cost_rule, read_revisions, read_sales
from optionledger.sources.scratch import materialize


def material_cost_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily material cost index for each model, holding its sales mix fixed.

    A model's basket is its positively priced sales whose (model, option) pair has a listed cost,
    and `base_cost` is their total at those costs. There is a row for each UTC date on which any
    pair's cost changes. `basket_cost` uses the costs in effect at the end of that date,
    `revised_sales` counts the sales with a revision by then, and `cost_index` is 100 at base cost.
    """
    paid_sales = read_sales(spark, data_dir).filter(costing.has_positive_price())
    sale_counts = paid_sales.groupBy(*SALES_KEYS).agg(count("*").alias("sale_count"))
    baskets = materialize(
        read_cost_rule(spark, data_dir)
        .with_mean_costs(sale_counts)
        .filter(isnotnull("pair_cost"))
    )
    intervals = materialize(
        costing.rename_to_sales_keys(
            build_cost_intervals(read_revisions(spark, data_dir))
        )
    )

    def build_delta(timestamp_column: str, sign: int) -> Column:
        signed_count = col("sale_count") * sign
        return struct(
            utc_date(timestamp_column).alias("index_on"),
            signed_count.alias("revised_sales"),
            numbers.times(
                numbers.minus("material_cost", "pair_cost"), signed_count
            ).alias("rise"),
        )

    # Each interval adds a delta to its model's totals at `valid_from` and reverses it at `valid_to`.
    daily_deltas = (
        lookup(intervals, baskets, SALES_KEYS, "inner")
        .select(
            "model_text",
            inline(array(build_delta("valid_from", 1), build_delta("valid_to", -1))),
        )
        .groupBy("model_text", "index_on")
        .agg(*sum_columns("revised_sales", "rise"))
    )
    change_dates = intervals.agg(collect_set(utc_date("valid_from"))).scalar()
    date_spine = (
        baskets.withColumn("base_cost", numbers.times("pair_cost", "sale_count"))
        .groupBy("model_text")
        .agg(*sum_columns("sale_count", "base_cost"))
        .withColumn("dates", change_dates)
        .withColumn("index_on", explode("dates"))
    )
    running_window = Window.partitionBy("model_text").orderBy("index_on")
    return (
        date_spine.join(daily_deltas, ["model_text", "index_on"], "left")
        .withColumn("rise", numbers.or_zero(F.sum("rise").over(running_window)))
        .select(
            "model_text",
            "index_on",
            "sale_count",
            zeroifnull(F.sum("revised_sales").over(running_window)).alias(
                "revised_sales"
            ),
            "base_cost",
            numbers.plus("base_cost", "rise").alias("basket_cost"),
        )
        .withColumn("cost_index", 100 * numbers.ratio("basket_cost", "base_cost"))
    )
