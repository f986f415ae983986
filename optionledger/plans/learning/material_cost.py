"""Material cost prediction for unlisted options, replacing the flat percent-of-price fallback."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    isnotnull,
    least,
    lit,
    log,
    lower,
    percentile_approx,
    regexp_extract,
    signum,
    struct,
    when,
    zeroifnull,
)

from optionledger.functions import numbers
from optionledger.operators import costing
from optionledger.operators.costing import SALES_KEYS
from optionledger.operators.joins import lookup
from optionledger.plans.extracts import read_costs, read_sales
from optionledger.sources.scratch import materialize

# Costs beyond this factor of the price are treated as data entry errors and excluded from training.
MAX_PLAUSIBLE_FACTOR = 20
# Prior weights, in number of codes, for shrinking each estimate towards the broader one.
_OVERALL_PRIOR = 1.0
_KIND_PRIOR = 0.1
_MODEL_PRIOR = 3.0
# Cap on a pair's log deviation from its code's ratio when estimating the model correction.
_MAX_DEVIATION = 0.5
# Decimal sums are exact, so leave-one-out subtraction leaks nothing through rounding error.
_DECIMAL_TYPE = "decimal(18,9)"

_LAST_WORD_PATTERN = r"(?s)\A.*(?<!\p{L})(\p{L}+)"


def learned_material_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the material cost of each paid model-option pair, leaving out its code's own costs.

    The prediction is the pair's median price times a cost ratio for the option category (the last
    word of its description) times a model correction. Both are leave-one-out means over all other
    codes, so `listed_cost` can be used to measure the accuracy on unlisted codes.
    """
    pair_stats = materialize(
        _compute_pair_stats(read_sales(spark, data_dir), read_costs(spark, data_dir))
    )
    code_stats = materialize(_compute_code_stats(pair_stats))
    deviation = col("log_ratio") - col("code_ratio")
    clamped_deviation = signum(deviation) * least(F.abs(deviation), lit(_MAX_DEVIATION))
    total, count = code_stats.agg(F.sum("code_ratio"), F.count("code_ratio")).first()
    features_df = lookup(
        pair_stats.drop("kind"), code_stats, ["options_code"]
    ).withColumns(
        {
            "deviation": clamped_deviation.cast(_DECIMAL_TYPE),
            "all_sum": lit(total or 0),
            "all_count": lit(count),
        }
    )

    stats_by_key = {
        "kind": _sum_and_count_by(code_stats, "kind", "code_ratio"),
        "model_text": _sum_and_count_by(features_df, "model_text", "deviation"),
    }
    for key, group_stats in stats_by_key.items():
        features_df = lookup(features_df, group_stats, [key], match_nulls=True)
    fallback_log_ratio = log(lit(costing.FALLBACK_PERCENT / 100))
    overall_log_ratio = _smoothed_leave_one_out_mean(
        "all", "code_ratio", fallback_log_ratio, _OVERALL_PRIOR
    )
    kind_log_ratio = _smoothed_leave_one_out_mean(
        "kind", "code_ratio", overall_log_ratio, _KIND_PRIOR
    )
    model_correction = _smoothed_leave_one_out_mean(
        "model_text", "deviation", lit(0.0), _MODEL_PRIOR
    )
    predicted_cost = col("median_price") * exp(kind_log_ratio + model_correction)
    return features_df.select(
        *SALES_KEYS, "mean_price", "listed_cost", predicted_cost.alias("predicted_cost")
    )


def _compute_pair_stats(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute each pair's prices, `kind`, listed cost and plausible cost-to-price `log_ratio`."""
    description = F.min(when(col("option_desc") != "", col("option_desc")))
    price_stats = (
        sales.filter(costing.has_positive_price())
        .dropna(subset=SALES_KEYS)
        .groupBy(*SALES_KEYS)
        .agg(
            numbers.ratio(F.sum("sales_price"), F.count("*")).alias("mean_price"),
            percentile_approx(col("sales_price").cast("double"), 0.5).alias(
                "median_price"
            ),
            lower(regexp_extract(description, _LAST_WORD_PATTERN, 1)).alias("kind"),
        )
    )
    listed_costs = (
        costing.rename_to_sales_keys(costs)
        .select(*SALES_KEYS, "material_cost")
        .distinct()
        .groupBy(*SALES_KEYS)
        .agg(
            numbers.ratio(F.sum("material_cost"), F.count("material_cost")).alias(
                "listed_cost"
            )
        )
    )
    ratio = col("listed_cost") / col("median_price")
    is_plausible = ratio.between(1 / MAX_PLAUSIBLE_FACTOR, MAX_PLAUSIBLE_FACTOR)
    return lookup(price_stats, listed_costs, SALES_KEYS).withColumn(
        "log_ratio", when(is_plausible, log(ratio))
    )


def _compute_code_stats(pair_stats: DataFrame) -> DataFrame:
    """Compute each code's median log ratio, `code_ratio`, and its most frequent `kind`."""
    ratios = pair_stats.groupBy("options_code").agg(
        percentile_approx("log_ratio", 0.5).cast(_DECIMAL_TYPE).alias("code_ratio")
    )
    kinds = (
        pair_stats.dropna(subset="kind")
        .groupBy("options_code", "kind")
        .count()
        .groupBy("options_code")
        .agg(F.max(struct("count", "kind"))["kind"].alias("kind"))
    )
    return ratios.join(kinds, "options_code", "left")


def _sum_and_count_by(df: DataFrame, key: str, value_col: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.sum(value_col).alias(f"{key}_sum"), F.count(value_col).alias(f"{key}_count")
    )


def _smoothed_leave_one_out_mean(
    key: str, value_col: str, prior: Column, prior_weight: float
) -> Column:
    """Return the group mean excluding the current row's value, shrunk towards `prior`."""
    others_sum = zeroifnull(f"{key}_sum") - zeroifnull(value_col)
    others_count = col(f"{key}_count") - isnotnull(value_col).cast("int")
    return (others_sum.cast("double") + prior * prior_weight) / (
        others_count + prior_weight
    )
