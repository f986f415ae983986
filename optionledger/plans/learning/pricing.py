"""Price elasticity of demand and profit-maximizing prices for options."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from optionledger.operators import costing
from optionledger.operators.costing import SALES_KEYS
from optionledger.operators.joins import lookup
from optionledger.plans.demand.take_rates import option_take_rate
from optionledger.plans.extracts import read_cost_rule, read_list_prices, read_sales
from optionledger.plans.learning.elasticity import fit_elasticities
from optionledger.sources.scratch import materialize

# A price change must raise profit even if the elasticity is off by this many standard errors.
SAFETY_MARGIN_STD_ERRORS = 3


def option_price_response(
    spark: SparkSession, data_dir: str, max_change_percent: int = 20
) -> DataFrame:
    """Estimate each option's price elasticity, and propose its most profitable price per model.

    Returns a row for every option of a sold model that appears in the sales, the cost list or the
    price list, even with no purchases. All rows are used in the fit. `elasticity` is the percentage
    change in the paid take rate for a 1% increase in list price. `current_price` is the list price,
    falling back to the most frequently paid price.

    `responds` is true if the elasticity is significantly negative; otherwise the price is left
    unchanged. `best_price` maximizes profit at the point estimate. `proposed_price` moves towards
    it only as far as profit still increases across the confidence interval. Both stay within
    `max_change_percent`. Past prices were not randomized, so validate proposals with a price test.
    """
    elasticity = col("elasticity")
    error_margin = SAFETY_MARGIN_STD_ERRORS * col("elasticity_error")
    current_price = col("current_price")
    proposed_price = col("proposed_price")
    max_price = current_price * (100 + max_change_percent) / 100
    # There is no gain below the price at which the take rate reaches 100%.
    saturation_price = current_price * F.pow(
        "take_rate", -1 / least(elasticity, lit(-1.0))
    )
    min_price = greatest(
        current_price * (100 - max_change_percent) / 100, saturation_price
    )

    def optimize_price(assumed_elasticity: Column) -> Column:
        optimum = col("unit_cost") * assumed_elasticity / (1 + assumed_elasticity)
        clamped_price = _clamp(
            when(assumed_elasticity < -1, optimum).otherwise(max_price),
            min_price,
            max_price,
        )
        return when(
            col("responds") & current_price.isNotNull(), clamped_price
        ).otherwise(current_price)

    def compute_profit(take_rate_col: str, price: Column) -> Column:
        return col("model_vehicles") * col(take_rate_col) * (price - col("unit_cost"))

    offers = materialize(_load_offers(spark, data_dir))
    safe_price = _clamp(
        current_price,
        optimize_price(elasticity - error_margin),
        optimize_price(elasticity + error_margin),
    )
    return (
        lookup(offers, fit_elasticities(offers), ["options_code"])
        .withColumn("responds", elasticity + error_margin < 0)
        .withColumns(
            {"best_price": optimize_price(elasticity), "proposed_price": safe_price}
        )
        .withColumn(
            "expected_take_rate",
            col("take_rate") * (proposed_price / current_price) ** elasticity,
        )
        .withColumn("current_profit", compute_profit("take_rate", current_price))
        .withColumn(
            "expected_profit", compute_profit("expected_take_rate", proposed_price)
        )
    )


def _load_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the paid vehicle count, prices and unit cost of each offered model-option pair.

    The sales are undated, so `list_price` is the median of the pair's positive list prices.
    """
    cost_rule = read_cost_rule(spark, data_dir)
    take_rates = option_take_rate(spark, data_dir)
    list_prices = (
        read_list_prices(spark, data_dir)
        .filter(col("list_price") > 0)
        .select(*SALES_KEYS, col("list_price").cast("double"))
    )
    paid_price_counts = (
        read_sales(spark, data_dir, having=("vin",))
        .filter(costing.has_positive_price())
        .groupBy(*SALES_KEYS, col("sales_price").cast("double").alias("price"))
        .count()
    )
    combined_df = cost_rule.listed.select(*SALES_KEYS)
    for source_df in (
        list_prices,
        paid_price_counts,
        take_rates.select(*SALES_KEYS, "paid_vehicles"),
    ):
        combined_df = combined_df.unionByName(source_df, allowMissingColumns=True)
    pairs = (
        combined_df.filter(col("options_code") != "")
        .groupBy(*SALES_KEYS)
        .agg(
            zeroifnull(F.max("paid_vehicles")).alias("paid_vehicles"),
            percentile_approx("list_price", 0.5).alias("list_price"),
            F.max(struct("count", "price"))["price"].alias("usual_price"),
        )
    )
    vehicle_counts = take_rates.select("model_text", "model_vehicles").distinct()
    current_price = coalesce("list_price", "usual_price")
    fallback_cost = current_price * costing.FALLBACK_PERCENT / 100
    return cost_rule.with_mean_costs(
        lookup(pairs, vehicle_counts, ["model_text"], "inner")
    ).select(
        *SALES_KEYS,
        "model_vehicles",
        "paid_vehicles",
        (col("paid_vehicles") / col("model_vehicles")).alias("take_rate"),
        "list_price",
        current_price.alias("current_price"),
        coalesce("pair_cost", "code_cost", fallback_cost).alias("unit_cost"),
    )


def _clamp(value: Column, lower_bound: Column, upper_bound: Column) -> Column:
    return least(greatest(value, lower_bound), upper_bound)
