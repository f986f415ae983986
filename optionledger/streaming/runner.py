"""Run streaming queries that write to an output directory's tables with exactly-once semantics."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from optionledger.session import stream_defaults
from optionledger.sources.changelog import ChangeLog
from optionledger.sources.inputs import stream_table
from optionledger.sources.scratch import temporary_scratch
from optionledger.sources.store import BATCH_COLUMN, TableStore


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    By default the query processes all available files and stops. With an interval such as
    `every="1 minute"` it keeps running. `files_per_batch` limits the size of a micro-batch.
    """

    every: str | None = None
    files_per_batch: int | None = None


class StreamRun:
    """One run of a named stream, checkpointed in `_checkpoints/<name>` alongside the tables."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        pace: TriggerConfig,
        name: str,
    ):
        self.store = TableStore(spark, output_dir)
        self._data_dir = data_dir
        self._pace = pace
        self._name = name
        self._checkpoint = self.store.root / f"_checkpoints/{name}"

    def read(self, table: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_table(
            self.store.spark, self._data_dir, table, self._pace.files_per_batch
        )

    def write_files(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write the stream with Spark's file sink to a table named after the run, and return it."""
        path = str(self.store.root / self._name)
        writer = df.writeStream.format("parquet").option("path", path)
        self._run(writer.partitionBy(list(partition_by)))
        return self.store.spark.read.schema(df.schema).parquet(path).select(df.columns)

    def append_to_tables(
        self,
        df: DataFrame,
        table_transforms: Mapping[str, Callable[[DataFrame], DataFrame]],
    ) -> list[DataFrame]:
        """Run the stream, applying each table's transform to every batch and appending the result."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            for table, transform in table_transforms.items():
                self.store.append(table, transform(batch_df), batch_id)

        self.for_each_batch(df, write_batch)
        return [
            self.store.read_batches(table, transform(df).schema).drop(BATCH_COLUMN)
            for table, transform in table_transforms.items()
        ]

    def keep_up_to_date(
        self, aggregated_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Run an aggregation in update mode, upsert the changes and return the latest row per key."""
        change_log = ChangeLog(self.store, self._name, aggregated_df.schema, keys)
        self.for_each_batch(aggregated_df, change_log.record, mode="update")
        return change_log.current()

    def for_each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Run the stream, calling `write_batch` with each batch (cached for reuse) and its ID."""

        def write_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                with temporary_scratch(self.store.spark):
                    write_batch(batch_df.persist(), batch_id)
            finally:
                batch_df.unpersist()

        self._run(df.writeStream.outputMode(mode).foreachBatch(write_cached_batch))

    def _run(self, writer: DataStreamWriter) -> None:
        interval = self._pace.every
        writer = writer.trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        with stream_defaults(self.store.spark):
            query = writer.start(checkpointLocation=str(self._checkpoint))
        try:
            query.awaitTermination()
        finally:
            query.stop()
