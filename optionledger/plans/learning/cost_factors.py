"""Imputation of missing costs as the product of a model factor and an option factor."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    col,
    concat,
    element_at,
    exp,
    greatest,
    least,
    lit,
    log,
    size,
    zeroifnull,
    zip_with,
)

from optionledger.operators.components import connected_components
from optionledger.operators.costing import COST_KEYS, SALES_KEYS
from optionledger.operators.joins import lookup
from optionledger.plans.extracts import read_costs, read_sales
from optionledger.session import get_fixed_partition_count
from optionledger.sources.scratch import materialize

# Convergence threshold on the maximum relative error of any model's fitted total.
TOLERANCE = 1e-9
MAX_SWEEPS = 1000

_MAX_SWEEP_HISTORY = 50
_MAX_STEP_SIZE = 2.0


def cost_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each cost as the product of a model factor and an option code factor.

    Unlike a mean, this accounts for more expensive models. For every model and every code, the
    fitted costs of the listed pairs sum to their listed costs. A sold but unlisted pair gets a
    fitted cost only if its model and code are in the same connected component of listed pairs;
    otherwise the product of the two factors is not identifiable.
    """
    listed_costs = materialize(
        read_costs(spark, data_dir)
        .filter(col("material_cost") > 0)
        .dropna(subset=COST_KEYS)
        .select(*COST_KEYS, "material_cost")
        .distinct()
        .groupBy(*COST_KEYS)
        .agg(avg(col("material_cost").cast("double")).alias("listed_cost"))
    )
    nodes = {key: concat(lit(f"{key}:"), key) for key in COST_KEYS}
    components = materialize(connected_components(listed_costs.select(*nodes.values())))
    # Every sweep needs a code's rows in one partition. A code has at most one row per model.
    costs_by_code = listed_costs.repartition(
        get_fixed_partition_count(spark), "option_code"
    ).persist()
    try:
        model_factors = fit_model_factors(costs_by_code)
    finally:
        costs_by_code.unpersist()
    factors = {
        "model": model_factors,
        "option_code": _compute_code_factors(listed_costs, model_factors),
    }

    sold_pairs = (
        read_sales(spark, data_dir)
        .select(*SALES_KEYS, lit(None))
        .toDF(*listed_costs.columns)
    )
    pairs = (
        listed_costs.union(sold_pairs)
        .groupBy(*COST_KEYS)
        .agg(F.max("listed_cost").alias("listed_cost"))
    )
    for key, node in nodes.items():
        factor_df = lookup(factors[key].withColumn("node", node), components, ["node"])
        factor_df = factor_df.withColumnRenamed("component", f"{key}_component").drop(
            "node"
        )
        pairs = lookup(pairs, factor_df, [key])
    fitted_cost = (col("model_factor") * col("code_factor")).alias("fitted_cost")
    same_component = col("model_component") == col("option_code_component")
    return pairs.filter(same_component).select(*COST_KEYS, "listed_cost", fitted_cost)


def fit_model_factors(listed_costs: DataFrame) -> DataFrame:
    """Estimate each `model_factor` by iterative proportional fitting.

    Plain sweeps converge slowly when models share few codes, so each starts from the combination
    of earlier results that minimizes the residual (Anderson acceleration). An accelerated step that
    lowers the likelihood is rejected. All vectors stay distributed; only their inner products are
    collected to the driver.
    """
    previous = _SweepResult(
        listed_costs.select(
            "model", *[array().cast("array<double>").alias(c) for c in _HISTORY]
        )
        .distinct()
        .transform(materialize)
    )
    gram_matrix = np.empty((0, 0))
    initial_log_factor = lit(0.0)
    for _ in range(MAX_SWEEPS):
        sweep = _run_sweep(
            listed_costs, previous.models, initial_log_factor, remember=len(gram_matrix)
        )
        if sweep.error <= TOLERANCE:
            return sweep.models.select(
                "model", exp(_last_element("results")).alias("model_factor")
            )
        if len(
            gram_matrix
        ) > 1 and sweep.likelihood < previous.likelihood - 1e-12 * abs(
            previous.likelihood
        ):
            gram_matrix = gram_matrix[-1:, -1:]
            initial_log_factor = _last_element("results")
            continue
        previous = sweep
        gram_matrix = np.pad(gram_matrix, (0, 1))
        gram_matrix[-1, :] = gram_matrix[:, -1] = sweep.products
        gram_matrix = gram_matrix[-_MAX_SWEEP_HISTORY:, -_MAX_SWEEP_HISTORY:]
        initial_log_factor = _best_weighted_mean(gram_matrix)
    raise RuntimeError(f"The cost factors did not converge in {MAX_SWEEPS} sweeps")


# Per-model array columns with an element per retained sweep: the new log factor and its change.
_HISTORY = ("results", "residuals")


@dataclass(frozen=True)
class _SweepResult:
    models: DataFrame
    error: float = np.inf
    likelihood: float = -np.inf
    products: Sequence[float] = ()


def _run_sweep(
    listed_costs: DataFrame,
    models: DataFrame,
    initial_log_factor: Column,
    remember: int,
) -> _SweepResult:
    """Update the code factors and then the model factors, starting from `initial_log_factor`."""
    models = models.withColumn("start", initial_log_factor).select(
        "model", "start", *_HISTORY
    )
    code_window = Window.partitionBy("option_code")
    code_factor = F.sum("listed_cost").over(code_window) / F.sum(exp("start")).over(
        code_window
    )
    totals = (
        lookup(listed_costs, models.select("model", "start"), ["model"])
        .withColumn("code_factor", code_factor)
        .groupBy("model")
        .agg(
            F.sum("listed_cost").alias("total"),
            log(F.sum("listed_cost") / F.sum("code_factor")).alias("result"),
            F.sum(col("listed_cost") * log("code_factor")).alias("code_likelihood"),
        )
    )
    new_values = {"results": col("result"), "residuals": col("result") - col("start")}
    updated_models = materialize(
        totals.join(models, "model").select(
            "model",
            "total",
            (col("code_likelihood") + col("total") * col("start")).alias("likelihood"),
            *[
                array_append(_last_n_elements(name, remember), new_values[name]).alias(
                    name
                )
                for name in _HISTORY
            ],
        )
    )
    weighted_residual = col("total") * _last_element("residuals")
    error, likelihood, inner_products = updated_models.agg(
        zeroifnull(F.max(F.abs(_last_element("residuals")))),
        F.sum("likelihood"),
        array(
            [
                F.sum(weighted_residual * col("residuals")[i])
                for i in range(remember + 1)
            ]
        ),
    ).first()
    return _SweepResult(updated_models, error, likelihood, inner_products)


def _best_weighted_mean(gram_matrix: np.ndarray) -> Column:
    """Return the residual-minimizing weighted mean of past results, with the step size clamped."""
    scale = 1 / np.sqrt(gram_matrix.diagonal())
    regularized_gram = gram_matrix * np.outer(scale, scale) + 1e-12 * np.eye(len(scale))
    weights = scale * np.linalg.solve(regularized_gram, scale)
    terms = zip_with(
        _last_n_elements("results", len(weights)),
        lit(weights / weights.sum()),
        lambda x, w: x * w,
    )
    step = aggregate(terms, -_last_element("results"), lambda acc, x: acc + x)
    max_step = lit(_MAX_STEP_SIZE)
    return _last_element("results") + greatest(least(step, max_step), -max_step)


def _compute_code_factors(
    listed_costs: DataFrame, model_factors: DataFrame
) -> DataFrame:
    return (
        lookup(listed_costs, model_factors, ["model"])
        .groupBy("option_code")
        .agg((F.sum("listed_cost") / F.sum("model_factor")).alias("code_factor"))
    )


def _last_element(array_col: str) -> Column:
    return element_at(array_col, -1)


def _last_n_elements(array_col: str, n: int) -> Column:
    return F.slice(array_col, size(array_col) - n + 1, n)
