"""End-to-end load: raw, structured and error tables per source, followed by the profit table."""

import hashlib
import logging
import re
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from optionledger.operators import layers, records
from optionledger.operators.costing import CostRule
from optionledger.plans.profit.table import PROFIT_TABLE, build_profit_table
from optionledger.sources import landing
from optionledger.sources.catalog import CORE_SOURCES, COSTS, LIST_PRICES, SALES, Source
from optionledger.sources.claim import claimed
from optionledger.sources.filesystem import HadoopPath
from optionledger.sources.inputs import LANDING_FILES, read_table
from optionledger.sources.store import TableStore

log = logging.getLogger(__name__)

RETRY_SECONDS = 60.0

# SQLSTATE classes for data exceptions (22), user-raised errors (P0) and invalid queries (42).
_NON_RETRYABLE_ERROR = re.compile(r"SQLSTATE: (22|P0|42)")


def load_folder(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    further_sources: Sequence[Source] = (),
    extra_columns: Mapping[str, Column] | None = None,
    on_written: Callable[[str], None] | None = None,
    retry_seconds: float = RETRY_SECONDS,
) -> DataFrame:
    """Load a landing directory into tables under `output_dir` and return the profit table.

    `landing_dir` must contain a `<source>.csv` file or directory for every source. Only one run at
    a time may use an output directory. Rerunning an interrupted load on the same files skips the
    completed tables and writes the rest. `extra_columns` are added to the raw tables alongside
    `content`, and `on_written` is called with each table's name after it is written.
    A write that fails with a potentially transient error is retried once after `retry_seconds`.
    """
    sources = (*CORE_SOURCES, *further_sources)
    paths = {source: f"{landing_dir}/{source.file_name}" for source in sources}
    missing = [path for path in paths.values() if not HadoopPath(spark, path).exists()]
    if missing:
        raise FileNotFoundError(
            f"The delivery is not complete without {', '.join(missing)}"
        )

    def read_raw(source: Source) -> DataFrame:
        files = landing.read_files(spark, paths[source], source.delimiter)
        return records.files_to_raw(files, extra_columns)

    store = TableStore(spark, output_dir)
    with claimed(store.root):
        # The profit table is written last. Until then, a restart computes the same stamp and skips
        # completed tables. Afterwards, the next run gets a new stamp and rewrites every table.
        fingerprint = landing.describe_files(spark, *paths.values()).fingerprint
        run_key = repr((fingerprint, sources, extra_columns, store.stamp(PROFIT_TABLE)))
        load = LoadRun(
            store,
            hashlib.sha256(run_key.encode()).hexdigest(),
            on_written,
            retry_seconds,
        )
        return load.through_to_profit(sources, partial(load.raw_table, read=read_raw))


def landing_zone_to_profit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retry_seconds: float = RETRY_SECONDS,
) -> DataFrame:
    """Load all landing zone deliveries as one batch and return the profit table.

    Only files whose name exactly matches a source are loaded, even if their delivery is incomplete.
    """
    load = LoadRun(TableStore(spark, output_dir), retry_seconds=retry_seconds)
    with claimed(load.store.root):
        return load.from_landed(read_table(spark, data_dir, LANDING_FILES))


def raw_layer_to_profit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retry_seconds: float = RETRY_SECONDS,
) -> DataFrame:
    """Rebuild the structured, error and profit tables from the raw layer alone."""
    load = LoadRun(TableStore(spark, output_dir), retry_seconds=retry_seconds)
    with claimed(load.store.root):
        return load.through_to_profit(
            CORE_SOURCES, lambda source: read_table(spark, data_dir, source.raw_table)
        )


def configured_source_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: Source = LIST_PRICES,
    retry_seconds: float = RETRY_SECONDS,
) -> DataFrame:
    """Ingest an additional configured source (list prices by default) from the landing zone.

    Writes its raw, structured and error tables, and returns the structured table.
    """
    load = LoadRun(TableStore(spark, output_dir), retry_seconds=retry_seconds)
    read_raw = partial(
        records.source_to_raw, read_table(spark, data_dir, LANDING_FILES)
    )
    with claimed(load.store.root):
        return load.structured_and_errors(source, load.raw_table(source, read_raw))


@dataclass(frozen=True)
class LoadRun:
    """Runs the steps of one load. If `stamp` is set, tables with a matching stamp are skipped."""

    store: TableStore
    stamp: str | None = None
    on_written: Callable[[str], None] | None = None
    retry_seconds: float = RETRY_SECONDS

    def from_landed(self, files: DataFrame) -> DataFrame:
        """Write all ten tables from landing zone rows and return the profit table."""
        read_raw = partial(records.source_to_raw, files)
        return self.through_to_profit(
            CORE_SOURCES, partial(self.raw_table, read=read_raw)
        )

    def through_to_profit(
        self, sources: Sequence[Source], load_raw: Callable[[Source], DataFrame]
    ) -> DataFrame:
        """Process the sources concurrently, then write and return the profit table."""
        raw_dfs = self._side_by_side(partial(load_raw, source) for source in sources)
        structured_dfs = self._side_by_side(
            partial(self.structured_and_errors, source, raw)
            for source, raw in zip(sources, raw_dfs)
        )
        structured = dict(zip(sources, structured_dfs))
        return self.write(
            PROFIT_TABLE,
            lambda: build_profit_table(
                structured[SALES], CostRule.of(structured[COSTS])
            ),
        )

    def raw_table(
        self, source: Source, read: Callable[[Source], DataFrame]
    ) -> DataFrame:
        """Write and return a source's raw table, in which `content` is required."""
        return self.write(
            source.raw_table, lambda: records.require_content(read(source))
        )

    def structured_and_errors(self, source: Source, raw: DataFrame) -> DataFrame:
        """Write a source's structured and error tables, and return the structured table."""
        builders = {
            source.structured_table: layers.raw_to_structured,
            source.error_table: layers.raw_to_errors,
        }
        structured, _ = self._side_by_side(
            partial(self.write, table, partial(build, raw.select("content"), source))
            for table, build in builders.items()
        )
        return structured

    def write(self, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Overwrite a table, retrying once on a potentially transient failure."""
        if self.stamp is not None and self.store.stamp(table) == self.stamp:
            log.info("Keeping %s from the interrupted run", table)
            return self.store.read(table)
        try:
            written = self.store.replace(table, build(), stamp=self.stamp)
        except Exception as error:
            if isinstance(error, ValueError) or _NON_RETRYABLE_ERROR.search(str(error)):
                raise
            log.warning(
                "Writing %s failed and will be tried again: %.300s", table, error
            )
            time.sleep(self.retry_seconds)
            written = self.store.replace(table, build(), stamp=self.stamp)
        log.info("Wrote %s", table)
        if self.on_written is not None:
            self.on_written(table)
        return written

    def _side_by_side(
        self, steps: Iterable[Callable[[], DataFrame]]
    ) -> list[DataFrame]:
        """Run independent Spark jobs concurrently so small jobs do not leave the cluster idle."""
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.store.spark)(step))
                for step in steps
            ]
        return [future.result() for future in futures]
