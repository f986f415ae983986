"""Table-backed deduplication state for streams, unaffected by downtime or late-arriving files.

Spark's state store has to evict by watermark, which drops or duplicates rows depending on batch
boundaries. A table retains the full history, and each batch reads only the partitions it needs.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from optionledger.operators.joins import lookup
from optionledger.sources.store import BATCH_COLUMN, TableStore


@dataclass(frozen=True)
class HistoryTable:
    """A table of deduplicated rows, partitioned as `<table>/<period>=<number>/batch=<n>`.

    `period` names an integer partition column derived from the row's event time. `identity` lists
    the deduplication key columns and defaults to all columns.
    """

    store: TableStore
    table: str
    schema: StructType
    period: str
    identity: Sequence[str] = ()

    def add(self, df: DataFrame, batch_id: int) -> set[int]:
        """Append the rows not seen in an earlier batch, and return all periods present in `df`."""
        periods = {period for (period,) in df.select(self.period).distinct().collect()}
        dedup_keys = self.identity or self.schema.names
        existing_df = (
            self.read(periods).filter(col(BATCH_COLUMN) < batch_id).select(*dedup_keys)
        )
        new_df = lookup(
            df.distinct(), existing_df, dedup_keys, "anti", match_nulls=True
        )
        self.store.append_within(self.table, self.period, new_df, batch_id)
        return periods

    def read(self, periods: Iterable[int] | None = None) -> DataFrame:
        """Read the given periods (default: all), with the `batch` each row first appeared in."""
        if periods is None:
            return self.store.read_batches(self.table, self.schema)
        partitions = (f"{self.period}={n}" for n in periods)
        table_path = self.store.root / self.table
        existing_partitions = [
            name for name in partitions if (table_path / name).exists()
        ]
        return self.store.read_batches(self.table, self.schema, existing_partitions)
