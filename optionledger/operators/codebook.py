"""Dictionary encoding of frequent strings to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    isnull,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from optionledger.operators.joins import can_broadcast
from optionledger.sources.scratch import materialize

_ENTRY = "_entry"
_SAMPLED_ROWS = 2_000_000
# Per-entry overhead in a join's hash table, excluding the string values.
_BYTES_PER_ENTRY = 128


@dataclass(frozen=True)
class Codebook:
    """A mapping from frequent values of string columns to integer IDs. Create with `Codebook.of`.

    Shuffle data is compressed in small blocks, within which strings rarely repeat, so IDs are much
    more compact. Values missing from the codebook stay unencoded, so it never affects results.
    """

    columns: Sequence[str] = ()
    entries: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str], row_count: int) -> Codebook:
        """Build a codebook from the most frequent sampled values, up to the broadcast threshold."""
        spark = rows.sparkSession
        if not can_broadcast(spark, _BYTES_PER_ENTRY):
            return cls()
        fraction = min(_SAMPLED_ROWS / max(row_count, 1), 1.0)
        counts = rows.sample(fraction, seed=0).groupBy(*columns).count()
        counts = materialize(
            counts.withColumn(_ENTRY, monotonically_increasing_id())
        ).dropna()
        size_expr = F.sum(octet_length(concat(*columns)) + _BYTES_PER_ENTRY)
        min_count, total_bytes = None, 0
        for count, num_bytes in sorted(
            counts.groupBy("count").agg(size_expr).collect(), reverse=True
        ):
            # The codebook is broadcast twice: keyed by value to encode and by ID to decode.
            total_bytes += 2 * num_bytes
            if not can_broadcast(spark, total_bytes):
                break
            min_count = count
        if min_count is None:
            return cls()
        return cls(columns, counts.filter(col("count") >= min_count).drop("count"))

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace strings found in the codebook with their ID."""
        if self.entries is None:
            return rows
        # Putting strings last gives adjacent rows longer common byte runs, which compress better.
        column_order = [
            name
            for name, dtype in sorted(
                rows.dtypes, key=lambda field: field[1] == "string"
            )
        ]
        unencoded_cols = {
            name: when(isnull(_ENTRY), col(name)) for name in self.columns
        }
        joined_df = rows.join(broadcast(self.entries), list(self.columns), "left")
        return joined_df.withColumns(unencoded_cols).select(*column_order, _ENTRY)

    def decode(self, rows: DataFrame) -> DataFrame:
        """Restore the original strings of encoded rows, preserving partitioning."""
        if self.entries is None:
            return rows
        entries = self.entries.select(_ENTRY, struct(*self.columns).alias("_texts"))
        decoded_cols = {
            name: coalesce(col("_texts")[name], name) for name in self.columns
        }
        joined_df = rows.join(broadcast(entries), _ENTRY, "left")
        return joined_df.withColumns(decoded_cols).drop(_ENTRY, "_texts")
