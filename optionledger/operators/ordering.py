"""Window functions over groups that are too large for one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    isnotnull,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from optionledger.sources.scratch import materialize

_SLICE = "_slice"
_OWN = "_own_row"


@dataclass(frozen=True)
class SlicedWindow:
    """A skew-tolerant window, partitioned by `keys` and sorted ascending by `order`.

    A standard window processes a whole group in one task. Here `slice` first range-partitions the
    rows into similarly sized slices, so that a large group spans many of them. The window then runs
    within each slice, and one carry-over row per slice and group propagates earlier results.
    Rows that tie on `keys` and `order` land in the same slice, so merge them beforehand.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Assign slice IDs by range. Boundaries are sampled, so materialize to keep them stable."""
        partitioned_df = df.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned_df.withColumn(_SLICE, spark_partition_id()))

    def with_running_sums(self, sliced_df: DataFrame, **values: Column) -> DataFrame:
        """Add each value's inclusive running sum, and its group total as `*_total`."""
        slice_totals = sliced_df.groupBy(*self.keys, _SLICE).agg(
            *[F.sum(value).alias(name) for name, value in values.items()]
        )
        group_window = Window.partitionBy(*self.keys)
        carryover_df = slice_totals.select(
            *self.keys,
            _SLICE,
            *[F.sum(name).over(self._earlier_slices).alias(name) for name in values],
            *[F.sum(name).over(group_window).alias(f"{name}_total") for name in values],
        )
        running_window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums = {name: F.sum(name).over(running_window) for name in values}
        totals = {
            f"{name}_total": first(f"{name}_total").over(running_window)
            for name in values
        }
        return self._scan(sliced_df.withColumns(values), carryover_df, sums | totals)

    def with_previous(
        self, sliced_df: DataFrame, name: str, value: Column
    ) -> DataFrame:
        """Add the last non-null `value` from the preceding rows of the group."""
        df = sliced_df.withColumn(name, value)
        sort_key = when(col(name).isNotNull(), struct(*self.order))
        last_non_null = last(name, ignorenulls=True)
        carryover_df = (
            df.groupBy(*self.keys, _SLICE)
            .agg(max_by(name, sort_key).alias(name))
            .withColumn(name, last_non_null.over(self._earlier_slices))
            .filter(isnotnull(name))
        )
        preceding_window = self._within_slice.rowsBetween(Window.unboundedPreceding, -1)
        return self._scan(
            df, carryover_df, {name: last_non_null.over(preceding_window)}
        )

    @staticmethod
    def _scan(
        df: DataFrame, carryover_df: DataFrame, window_exprs: dict[str, Column]
    ) -> DataFrame:
        """Evaluate the window expressions with each carry-over row sorted first in its slice."""
        return (
            df.withColumn(_OWN, lit(True))
            .unionByName(
                carryover_df.withColumn(_OWN, lit(False)), allowMissingColumns=True
            )
            .withColumns(window_exprs)
            .filter(_OWN)
            .drop(_OWN)
        )

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(_OWN, *self.order)

    @property
    def _earlier_slices(self) -> WindowSpec:
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        return window.rowsBetween(Window.unboundedPreceding, -1)
