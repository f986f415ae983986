"""Reports on the most profitable and the loss-making options."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when

from optionledger.functions import numbers
from optionledger.operators import costing
from optionledger.operators.costing import SALES_KEYS, sum_columns
from optionledger.operators.joins import lookup
from optionledger.operators.ordering import SlicedWindow
from optionledger.plans.extracts import read_cost_rule, read_sales
from optionledger.sources.scratch import materialize

# A pair qualifies for a band if higher-ranked pairs total less than this percentage of the profit.
BAND_A_PERCENT = 80
BAND_B_PERCENT = 95


def top_options_per_model(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """List each model's most profitable options, breaking ties by ascending option code."""
    rank_window = Window.partitionBy("model_text").orderBy(
        desc("profit"), "options_code"
    )
    # Spark applies a limit on `row_number` in every partition before it shuffles by model.
    return (
        _load_costed_pairs(spark, data_dir)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top)
        .select(
            "model_text", "position", "options_code", "row_count", "revenue", "profit"
        )
    )


def option_profit_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank profitable model/option pairs and assign ABC bands by cumulative profit share."""
    pairs = _load_costed_pairs(spark, data_dir).filter(col("profit") > 0)
    rank_window = SlicedWindow(["scope"], ["descending_profit", *SALES_KEYS])
    sliced = rank_window.slice(
        pairs.select(
            *SALES_KEYS,
            "profit",
            lit("all").alias("scope"),
            numbers.minus(numbers.zero(), "profit").alias("descending_profit"),
        )
    )
    ranked = rank_window.with_running_sums(
        sliced, position=lit(1), cumulative_profit=col("profit")
    )
    total_profit = col("cumulative_profit_total")

    def is_prior_share_below(percent: int) -> Column:
        return numbers.times("ahead", lit(100)) < numbers.times(
            total_profit, lit(percent)
        )

    band = when(is_prior_share_below(BAND_A_PERCENT), "A").when(
        is_prior_share_below(BAND_B_PERCENT), "B"
    )
    return ranked.withColumn(
        "ahead", numbers.minus("cumulative_profit", "profit")
    ).select(
        *SALES_KEYS,
        "profit",
        "position",
        "cumulative_profit",
        numbers.ratio("cumulative_profit", total_profit).alias("cumulative_share"),
        band.otherwise("C").alias("band"),
    )


def loss_making_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find model/option pairs with paid sales below cost, with their loss and break-even price."""
    rule = read_cost_rule(spark, data_dir)
    paid_sales = read_sales(spark, data_dir).filter(costing.has_positive_price())
    # The percentage-of-price fallback never exceeds the price, so only listed costs cause a loss.
    is_matched = col("rule") == costing.MATCHED
    break_even = when(is_matched, col("highest_cost")).otherwise(col("code_cost"))
    loss_pairs = materialize(
        rule.totals_per_pair(paid_sales)
        .filter(col("lowest_price") < break_even)
        .select(
            *SALES_KEYS,
            "rule",
            _costed_row_count(),
            "profit",
            break_even.alias("break_even_price"),
        )
    )
    prices = lookup(
        paid_sales, loss_pairs, SALES_KEYS, "inner", match_nulls=True
    ).filter(col("sales_price") < col("break_even_price"))
    costs = (
        lookup(rule.listed, loss_pairs, SALES_KEYS, "semi")
        .select(*SALES_KEYS, "material_cost")
        .union(loss_pairs.filter(~is_matched).select(*SALES_KEYS, "break_even_price"))
    )
    return lookup(
        loss_pairs, _compute_pair_losses(prices, costs), SALES_KEYS, match_nulls=True
    ).select(
        *SALES_KEYS,
        "row_count",
        "loss_rows",
        "loss",
        col("profit").alias("net_profit"),
        "break_even_price",
        (col("loss_rows") == col("row_count")).alias("always_loses"),
    )


def _compute_pair_losses(prices: DataFrame, costs: DataFrame) -> DataFrame:
    """Per pair, count the combinations with `sales_price` below `material_cost` and sum the losses.

    To avoid joining every price to every cost, sort both together and compute running sums. At
    each cost row, the sums cover exactly the sales priced below that cost.
    """
    histogram = (
        prices.select(
            *SALES_KEYS, col("sales_price").alias("amount"), lit(True).alias("is_price")
        )
        .union(
            costs.select(*SALES_KEYS, "material_cost", lit(False)).dropna(
                subset="material_cost"
            )
        )
        .groupBy(*SALES_KEYS, "amount", "is_price")
        .count()
    )
    amount_window = SlicedWindow(SALES_KEYS, ["amount", "is_price"])
    sale_count = when(col("is_price"), col("count"))
    running_totals = amount_window.with_running_sums(
        amount_window.slice(histogram),
        cheaper_sales=sale_count,
        cheaper_revenue=numbers.times("amount", sale_count),
    )
    return (
        running_totals.filter(~col("is_price"))
        .withColumn("their_costs", numbers.times("amount", "cheaper_sales"))
        .withColumn("shortfall", numbers.minus("cheaper_revenue", "their_costs"))
        .groupBy(*SALES_KEYS)
        .agg(
            F.sum(col("cheaper_sales") * col("count")).alias("loss_rows"),
            F.sum(numbers.times("shortfall", "count")).alias("loss"),
        )
    )


def _load_costed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `row_count`, `revenue` and `profit` of the costed rows per pair with non-null keys."""
    sales = read_sales(spark, data_dir).dropna(subset=SALES_KEYS)
    return (
        read_cost_rule(spark, data_dir)
        .totals_per_pair(sales)
        .select(
            *SALES_KEYS,
            _costed_row_count(),
            col("costed_revenue").alias("revenue"),
            "profit",
        )
        .groupBy(*SALES_KEYS)
        .agg(*sum_columns("row_count", "revenue", "profit"))
        .filter(col("row_count") > 0)
    )


def _costed_row_count() -> Column:
    return (col("row_count") - col("uncosted_rows")).alias("row_count")
