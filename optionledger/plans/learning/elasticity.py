"""Poisson regression of purchase counts on log list price, with model and option fixed effects.

A pair's expected purchases are `model effect * option effect * price ** elasticity`. The fixed
effects control for expensive models having both higher option prices and higher take rates. The
elasticity is therefore identified only by pairs priced unusually low or high. Pairs with zero
purchases are included like any other observation.

Paid prices are unsuitable: they are observed only where there were purchases, and they include
discounts. Pairs without a list price therefore contribute only to the model effects.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    isnotnull,
    lit,
    log,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from optionledger.operators.joins import lookup
from optionledger.sources.scratch import materialize

# The fit has converged when the combined change in all estimates over one sweep is less than this
# many standard errors.
TOLERANCE = 0.03
MAX_SWEEPS = 500

# Prior standard deviations of the overall elasticity around 0, and of each option's around that.
_PRIOR_SPREAD, _SPREAD_BETWEEN_OPTIONS = 3.0, 0.3
_MAX_STEP_SIZE = 2.0

_OPTION_KEY = ("options_code", "priced")


def fit_elasticities(offers: DataFrame) -> DataFrame:
    """Estimate the `elasticity` and its standard error, `elasticity_error`, per `options_code`.

    `offers` has a row per model and option with `model_vehicles`, `paid_vehicles` and `list_price`.
    A pooled elasticity is fitted across all options, and each option's estimate is shrunk to it.
    """
    observations = offers.select(
        "model_text",
        "options_code",
        "model_vehicles",
        col("paid_vehicles").alias("takers"),
        isnotnull("list_price").alias("priced"),
        log("list_price").alias("log_price"),
    )
    models = observations.select(
        "model_text", lit(1.0).alias("effect"), lit(0.0).alias("level")
    )
    models, slope = models.distinct(), 0.0
    for _ in range(MAX_SWEEPS):
        fitted = _add_fitted_values(observations, models, slope)
        updated_models = materialize(_update_model_effects(fitted))
        totals = _collect_totals(updated_models)
        # Normalize: only products of effects are identified, so their scale would converge slowly.
        effect = col("effect") / totals.mean_effect
        models = updated_models.select("model_text", effect.alias("effect"), "level")
        precision = totals.information + _PRIOR_SPREAD**-2
        step = (totals.score - slope * _PRIOR_SPREAD**-2) / precision
        slope += max(min(step, _MAX_STEP_SIZE), -_MAX_STEP_SIZE)
        if (
            step**2 * precision + totals.moved + totals.shifted * (1 + slope**2)
            < TOLERANCE**2
        ):
            return _estimate_option_elasticities(fitted, slope, totals)
    raise RuntimeError(f"The price response did not converge in {MAX_SWEEPS} sweeps")


def _add_fitted_values(
    observations: DataFrame, models: DataFrame, slope: float
) -> DataFrame:
    """Fit option effects, then add `expected` purchases and the log price residual, `unusual`."""
    relative_log_price = zeroifnull(col("log_price") - col("level"))
    weight = col("model_vehicles") * col("effect") * exp(slope * relative_log_price)
    joined_df = lookup(observations, models, ["model_text"])
    option_effects = joined_df.groupBy(*_OPTION_KEY).agg(
        (F.sum("takers") / F.sum(weight)).alias("option_effect"),
        (F.sum(weight * relative_log_price) / F.sum(weight)).alias("option_level"),
    )
    price_residual = relative_log_price - col("option_level")
    expected = weight * col("option_effect")
    return lookup(joined_df, option_effects, _OPTION_KEY).withColumns(
        {
            "unusual": price_residual,
            "expected": expected,
            "score": price_residual * (col("takers") - expected),
            "information": price_residual * price_residual * expected,
        }
    )


def _update_model_effects(fitted: DataFrame) -> DataFrame:
    """Update each model's `effect` and price `level`, with convergence and slope statistics."""
    observed = F.sum("takers")
    expected = F.sum("expected")
    effect = F.max("effect")
    # A pseudocount of one keeps the effect of a model with no purchases from decaying indefinitely.
    multiplier = (observed + 1) / (expected + effect)
    weighted_sum = F.sum(col("expected") * col("unusual"))
    shift = zeroifnull(
        try_divide(weighted_sum, F.sum(when(col("priced"), col("expected"))))
    )
    return fitted.groupBy("model_text").agg(
        (effect * multiplier).alias("effect"),
        (F.max("level") + shift).alias("level"),
        ((observed + 1) * log(multiplier) ** 2).alias("moved"),
        (shift * weighted_sum).alias("shifted"),
        F.sum("score").alias("score"),
        F.sum("information").alias("information"),
        F.sum(col("score") ** 2).alias("scatter"),
    )


def _estimate_option_elasticities(
    fitted: DataFrame, slope: float, totals: Row
) -> DataFrame:
    # Correct for overdispersion: counts with more than Poisson variance carry less information.
    dispersion = max(totals.scatter / (totals.information or 1), 1)
    overall_variance = 1 / (totals.information / dispersion + _PRIOR_SPREAD**-2)
    precision = F.sum("information") / dispersion + _SPREAD_BETWEEN_OPTIONS**-2
    shrinkage = _SPREAD_BETWEEN_OPTIONS**-2 / precision
    return fitted.groupBy("options_code").agg(
        (slope + F.sum("score") / dispersion / precision).alias("elasticity"),
        sqrt(1 / precision + shrinkage**2 * overall_variance).alias("elasticity_error"),
    )


def _collect_totals(updated_models: DataFrame) -> Row:
    stat_columns = ("score", "information", "scatter", "moved", "shifted")
    sums = [zeroifnull(F.sum(name)).alias(name) for name in stat_columns]
    return updated_models.agg(*sums, avg("effect").alias("mean_effect")).first()
