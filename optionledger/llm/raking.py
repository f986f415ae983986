"""Iterative proportional fitting (raking) of sampling probabilities to target token shares.

A cell is a combination of one value per column. Each value has a weight, whose logarithm is its
`level`. A cell's probability is the product of its values' weights, capped at 1. Each sweep
updates the log weights one column at a time, in reverse column order.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from optionledger.llm.tables import checkpoint_and_clean_shuffle
from optionledger.operators.joins import lookup, can_broadcast

# Finite substitute for log(0). Unlike -inf, it can be subtracted from itself without producing NaN.
_LOG_ZERO = -1e100

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Target:
    """Target token shares for the values of one column. Null is treated as a regular value.

    Values in `shares` use the specified share. The others split the remainder in proportion to their
    token counts raised to `exponent`: 1 preserves their distribution and 0 makes it uniform.
    """

    shares: Mapping[object, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self):
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("Shares must not be negative or add up to more than 1")

    @property
    def rest(self) -> float:
        """The remaining share for values not listed in `shares`."""
        return max(1 - sum(self.shares.values()), 0)

    def tokens(self, values: list, available: np.ndarray, budget: float) -> np.ndarray:
        """Allocate the budget, capping values at their available tokens and redistributing the rest."""
        explicit_shares = np.array(
            [self.shares.get(value, np.nan) for value in values], float
        )
        weights = np.where(
            np.isnan(explicit_shares) & (available > 0), available**self.exponent, 0
        )
        shares = np.nan_to_num(explicit_shares) + self.rest * weights / (
            weights.sum() or 1
        )

        is_capped = np.zeros(len(values), bool)
        while True:
            scale = (budget - available[is_capped].sum()) / (
                shares[~is_capped].sum() or 1
            )
            target_tokens = np.where(is_capped, available, shares * scale)
            if not (target_tokens > available).any():
                return target_tokens
            is_capped |= target_tokens > available

    def tokens_column(self, values: DataFrame, budget: float) -> Column:
        """Return the `tokens` allocation as a column over a DataFrame of `value` and `available`."""
        value = col("value")
        available = col("available")
        share_cases = [
            when(value.eqNullSafe(key), share) for key, share in self.shares.items()
        ]
        explicit_share = coalesce(*share_cases, lit(None).cast("double"))
        weight = when(
            explicit_share.isNull() & (available > 0), available**self.exponent
        ).otherwise(0.0)
        share = coalesce(
            explicit_share,
            self.rest * weight / (values.agg(F.sum(weight)).first()[0] or 1),
        )

        scale, prev_num_capped = 0.0, None
        while True:
            is_capped = share * scale > available
            num_capped, capped_tokens, uncapped_share = values.agg(
                count_if(is_capped),
                zeroifnull(F.sum(when(is_capped, available))),
                F.sum(when(~is_capped, share)),
            ).first()
            if num_capped == prev_num_capped:
                return least(available, share * scale)
            scale = max(scale, (budget - capped_tokens) / (uncapped_share or 1))
            prev_num_capped = num_capped


@dataclass(frozen=True)
class Raking:
    """Raking solver with convergence and execution settings.

    Fitting stops when every target is met within `tolerance` (a fraction of the budget), when the
    probabilities stall, or after `max_sweeps`. Up to `cells_in_memory` cells are fitted on the
    driver, saving several Spark jobs per sweep. Larger inputs run in Spark with the same results.
    """

    tolerance: float = 1e-6
    max_sweeps: int = 2000
    cells_in_memory: int = 1_000_000

    def __post_init__(self):
        if self.tolerance < 0 or self.max_sweeps < 1:
            raise ValueError(
                "Raking needs a sweep, and a tolerance that is not negative"
            )

    def fit(
        self, cells: DataFrame, targets: Mapping[str, Target], sample_fraction: float
    ) -> DataFrame:
        """Add `probability` to `cells`, which must have the target columns in order, then `tokens`."""
        cells = checkpoint_and_clean_shuffle(cells)
        num_cells, total_tokens = cells.agg(
            count("*"), zeroifnull(F.sum("tokens"))
        ).first()
        budget = sample_fraction * total_tokens
        solver = (_ArrayFit if num_cells <= self.cells_in_memory else _TableFit)(
            cells, targets, budget
        )

        abs_tolerance = self.tolerance * budget
        for sweeps_left in reversed(range(self.max_sweeps)):
            max_error, delta = solver.sweep()
            if max_error <= abs_tolerance:
                return solver.rates()
            if (
                delta <= abs_tolerance
                and delta * sweeps_left < max_error - abs_tolerance
            ):
                break
        _log.warning(
            "The targets cannot all be met: one is off by %.3g of the mix",
            max_error / budget,
        )
        return solver.rates()


class _ArrayFit:
    """In-memory raking on the driver, for small numbers of cells."""

    def __init__(self, cells: DataFrame, targets: Mapping[str, Target], budget: float):
        self._spark = cells.sparkSession
        self._cells = cells.orderBy(*targets).toArrow()
        self._tokens = self._cells["tokens"].to_numpy().astype(float)
        self._levels = np.zeros(len(self._tokens))
        self._margins = []
        for column, target in targets.items():
            encoded = (
                self._cells[column]
                .combine_chunks()
                .dictionary_encode(null_encoding="encode")
            )
            codes = encoded.indices.to_numpy()
            values = encoded.dictionary.to_pylist()
            self._margins.append(
                (codes, target.tokens(values, self._drawn(codes), budget))
            )

    def sweep(self) -> tuple[float, float]:
        """Run one sweep and return the maximum target error and the total change, both in tokens.

        A decreasing cell weight counts as a change even while above 1, because its capped
        probability has yet to reflect the decrease.
        """
        prev_levels = self._levels
        for codes, target_tokens in reversed(self._margins):
            expected = self._drawn(codes)
            factors = np.divide(
                target_tokens, expected, out=np.ones(len(expected)), where=expected > 0
            )
            steps = np.log(
                factors, out=np.full(len(expected), _LOG_ZERO), where=factors > 0
            )
            self._levels = self._levels + steps[codes]
        errors = [
            abs(self._drawn(codes) - target_tokens).max(initial=0)
            for codes, target_tokens in self._margins
        ]
        old_prob, new_prob, ratio = np.exp(
            np.minimum([prev_levels, self._levels, self._levels - prev_levels], 0)
        )
        return max(errors), self._tokens @ np.maximum(
            new_prob - old_prob, old_prob * (1 - ratio)
        )

    def rates(self) -> DataFrame:
        """Return the cells with their sampling `probability`."""
        rates = self._cells.append_column(
            "probability", pa.array(self._probabilities())
        )
        rates_df = self._spark.createDataFrame(rates)
        return (
            broadcast(rates_df)
            if can_broadcast(self._spark, rates.nbytes)
            else rates_df
        )

    def _probabilities(self) -> np.ndarray:
        return np.exp(np.minimum(self._levels, 0))

    def _drawn(self, codes: np.ndarray) -> np.ndarray:
        return np.bincount(codes, self._tokens * self._probabilities())


class _TableFit:
    """Distributed raking for any number of cells. Each sweep rewrites only the marginal tables."""

    def __init__(self, cells: DataFrame, targets: Mapping[str, Target], budget: float):
        self._names = cells.columns
        self._numbers = range(len(targets))
        self._cells = cells.toDF(*[f"value_{n}" for n in self._numbers], "tokens")
        self._margins = []
        for n, target in enumerate(targets.values()):
            totals = self._cells.groupBy(f"value_{n}").agg(F.sum("tokens"))
            values = checkpoint_and_clean_shuffle(totals.toDF("value", "available"))
            target_tokens = target.tokens_column(values, budget)
            self._margins.append(
                _compute_marginal(values, n, "value", target_tokens, lit(0.0), lit(0.0))
            )

    def sweep(self) -> tuple[float, float]:
        """Run one sweep and return the maximum target error and the total change, both in tokens."""
        prev_cell_level = self._summed("before")
        cell_level = self._summed("level")
        old_prob, new_prob, ratio = map(
            _to_capped_probability,
            (prev_cell_level, cell_level, cell_level - prev_cell_level),
        )
        expected = F.sum(col("tokens") * new_prob).alias("drawn")
        for n in reversed(self._numbers):
            value, target_tokens, level = (
                col(f"{name}_{n}") for name in ("value", "wanted", "level")
            )
            factor = coalesce(try_divide(target_tokens, "drawn"), lit(1.0))
            step = when(factor > 0, log(factor)).otherwise(_LOG_ZERO)
            totals = self._joined().groupBy(value, target_tokens, level).agg(expected)
            self._margins[n] = checkpoint_and_clean_shuffle(
                _compute_marginal(totals, n, value, target_tokens, level, level + step)
            )

        grouping_sets = [[f"value_{n}", f"wanted_{n}"] for n in self._numbers]
        delta = F.sum(
            col("tokens") * greatest(new_prob - old_prob, old_prob * (1 - ratio))
        ).alias("moved")
        error = F.abs(
            col("drawn") - coalesce(*[target_col for _, target_col in grouping_sets])
        )
        totals = (
            self._joined()
            .groupingSets(grouping_sets, *sum(grouping_sets, []))
            .agg(expected, delta)
        )
        return tuple(
            totals.agg(F.max(error), F.sum("moved") / len(grouping_sets)).first()
        )

    def rates(self) -> DataFrame:
        """Return the cells with their sampling `probability`."""
        rates = self._joined().select(
            *self._cells.columns, _to_capped_probability(self._summed("level"))
        )
        return checkpoint_and_clean_shuffle(rates.toDF(*self._names, "probability"))

    def _joined(self) -> DataFrame:
        cells = self._cells
        for n, marginal in enumerate(self._margins):
            cells = lookup(cells, marginal, [f"value_{n}"], match_nulls=True)
        return cells

    def _summed(self, prefix: str) -> Column:
        return sum(col(f"{prefix}_{n}") for n in self._numbers)


def _compute_marginal(df: DataFrame, index: int, *columns: Column | str) -> DataFrame:
    """Select one column's values, target tokens, and log weights before and after a sweep."""
    names = [f"{name}_{index}" for name in ("value", "wanted", "before", "level")]
    return df.select(*columns).toDF(*names)


def _to_capped_probability(level: Column) -> Column:
    return exp(least(level, lit(0.0)))
