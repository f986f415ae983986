"""Measure the impact and accuracy of the cost rule's fallback branches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    inline,
    isnotnull,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from optionledger.functions import numbers
from optionledger.operators import costing
from optionledger.operators.cooccurrence import count_pairs
from optionledger.operators.costing import SALES_KEYS, sum_columns
from optionledger.operators.joins import lookup, repartition_by_keys
from optionledger.plans.extracts import read_cost_rule, read_costs, read_sales
from optionledger.sources.scratch import materialize

TRIAL_PERCENTS = (30, 35, 40, 45, 50, 55, 60)


def cost_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row counts, revenue and profit by model and cost rule branch."""
    return (
        read_cost_rule(spark, data_dir)
        .totals_per_pair(read_sales(spark, data_dir))
        .groupBy("model_text", "rule")
        .agg(
            *sum_columns(
                "row_count", "uncosted_rows", "revenue", "production_costs", "profit"
            )
        )
    )


def fallback_share_sensitivity(
    spark: SparkSession, data_dir: str, percents: tuple[int, ...] = TRIAL_PERCENTS
) -> DataFrame:
    """Compute profit per model with unlisted options costed at each given percentage of price."""
    scenario_costs = {
        f"at_{p}": F.sum(numbers.percent_of("sales_price", p)) for p in percents
    }

    def sum_if_price_share(value: Column) -> Column:
        return F.sum(when(col("rule") == costing.PRICE_SHARE, value))

    savings = [
        sum_if_price_share(numbers.minus("production_costs", f"at_{p}"))
        for p in percents
    ]
    scenario_saving = numbers.or_zero(get("savings", "trial"))
    return (
        read_cost_rule(spark, data_dir)
        .totals_per_pair(read_sales(spark, data_dir), **scenario_costs)
        .groupBy("model_text")
        .agg(
            F.sum("profit").alias("booked"),
            sum_if_price_share(col("row_count")).alias("affected_rows"),
            array(savings).alias("savings"),
        )
        .select("*", posexplode(lit(list(percents))).alias("trial", "share_percent"))
        .withColumn("profit_change", when(isnotnull("booked"), scenario_saving))
        .select(
            "model_text",
            "share_percent",
            zeroifnull("affected_rows").alias("affected_rows"),
            numbers.plus("booked", "profit_change").alias("profit"),
            "profit_change",
        )
    )


def fallback_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of both fallbacks per model, using paid sales with a known cost.

    The code average excludes the sale's own model (leave-one-out) to simulate an unlisted model.
    """
    known_costs = costing.get_known_costs(read_costs(spark, data_dir))
    pair_totals = known_costs.groupBy(*SALES_KEYS).agg(
        F.sum("material_cost").alias("own_total"), count("*").alias("own_rows")
    )
    code_totals = pair_totals.groupBy("options_code").agg(
        F.sum("own_total").alias("total"), F.sum("own_rows").alias("rows")
    )
    other_row_count = col("rows") - col("own_rows")
    backtest_pairs = (
        lookup(pair_totals, code_totals, ["options_code"])
        .filter(other_row_count > 0)
        .select(
            *SALES_KEYS,
            numbers.ratio("own_total", "own_rows").alias("actual"),
            numbers.ratio(numbers.minus("total", "own_total"), other_row_count).alias(
                "others"
            ),
        )
    )
    paid_sales = read_sales(spark, data_dir).filter(costing.has_positive_price())
    estimates = {
        costing.CODE_AVERAGE: col("others"),
        costing.PRICE_SHARE: col("sales_price").cast("double")
        * costing.FALLBACK_PERCENT
        / 100,
    }
    return (
        lookup(paid_sales, backtest_pairs, SALES_KEYS, "inner")
        .withColumns(estimates)
        .unpivot(["model_text", "actual"], list(estimates), "rule", "estimate")
        .groupBy("model_text", "rule")
        .agg(
            count("*").alias("cases"),
            avg("actual").alias("mean_actual"),
            avg("estimate").alias("mean_estimate"),
            avg(F.abs(col("estimate") - col("actual"))).alias("mean_absolute_error"),
        )
    )


def cost_from_nearest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing cost from the donor model with the most similar option set.

    `similarity` is the Jaccard index of the two sets. Ties are broken by donor model, ascending.
    """
    pair_costs = materialize(
        costing.rename_to_sales_keys(read_costs(spark, data_dir))
        .select(*SALES_KEYS, "material_cost")
        .dropna()
        .distinct()
        .groupBy(*SALES_KEYS)
        .agg(numbers.mean("material_cost").alias("estimated_cost"))
    )
    option_counts = pair_costs.groupBy("model_text").agg(count("*").alias("size"))
    sold_pairs = (
        read_sales(spark, data_dir)
        .filter(costing.has_positive_price())
        .select(*SALES_KEYS)
        .distinct()
    )
    uncosted = lookup(
        lookup(sold_pairs, pair_costs, SALES_KEYS, "anti"),
        option_counts,
        ["model_text"],
        "semi",
    )

    overlaps = count_pairs(pair_costs, basket="options_code", item="model_text")
    union_size = col("baskets_a") + col("baskets_b") - col("baskets")
    symmetric_pairs = array(
        struct(col("a").alias("model_text"), col("b").alias("donor_model")),
        struct(col("b").alias("model_text"), col("a").alias("donor_model")),
    )
    similarities = overlaps.select(
        inline(symmetric_pairs),
        numbers.ratio("baskets", union_size).alias("similarity"),
    )

    donors = pair_costs.withColumnRenamed("model_text", "donor_model")
    candidates = lookup(
        repartition_by_keys(uncosted, *SALES_KEYS), donors, ["options_code"], "inner"
    )
    candidate = struct("donor_model", "similarity", "estimated_cost")
    return (
        lookup(candidates, similarities, ["model_text", "donor_model"])
        .fillna({"similarity": 0.0})
        .groupBy(*SALES_KEYS)
        .agg(min_by(candidate, struct(-col("similarity"), "donor_model")).alias("best"))
        .select(*SALES_KEYS, "best.*")
    )
