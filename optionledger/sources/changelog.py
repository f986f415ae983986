"""A merge-on-read table that supports upserts by key without a full scan or rewrite."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from optionledger.operators.joins import semi_join, lookup, anti_join
from optionledger.session import get_fixed_partition_count
from optionledger.sources.filesystem import HadoopPath
from optionledger.sources.scratch import materialize
from optionledger.sources.store import BATCH_COLUMN, TableStore

BUCKET_COLUMN = "bucket"

_BATCH_METADATA_FILE = "_batch.json"
# Partition folder in which a snapshot stores the rows of all buckets.
_ALL_BUCKETS = f"{BUCKET_COLUMN}=-1"


@dataclass(frozen=True)
class ChangeLog:
    """A log in which each batch holds all rows for its changed keys, superseding earlier batches.

    Keys are hashed into buckets, and the first batch fixes the bucket count. Each batch's metadata
    lists every bucket's chain: a base batch holding the full bucket, followed by its delta batches.
    A write to a bucket whose chain length has reached `longest_chain` compacts that bucket.
    A `snapshot` resets all chains.
    """

    store: TableStore
    table: str
    schema: StructType
    keys: Sequence[str]
    longest_chain: int = 20

    def record(
        self, updates: DataFrame, batch_id: int | None = None, note: object = None
    ) -> None:
        """Upsert the rows as the next batch, or as `batch_id` unless that batch already exists.

        Rows are conformed to the table schema, with missing columns set to null. `note` is any
        JSON-serializable value and is committed atomically with the rows.
        """
        batch_id = self.store.next_batch(self.table) if batch_id is None else batch_id
        chains, snapshot = self._layout(batch_id)
        updates = self._bucketed(updates.to(self.schema), chains)
        to_compact = {
            bucket
            for bucket, chain in enumerate(chains)
            if len(chain) >= self.longest_chain
        }
        if to_compact:
            updates = materialize(updates)
            to_compact &= _collect_buckets(updates)
            updates = self._overlay(self._read(chains, snapshot, to_compact), updates)

        def write_metadata(folder: HadoopPath) -> None:
            for name in folder.children(f"{BUCKET_COLUMN}=*"):
                bucket = int(name.removeprefix(f"{BUCKET_COLUMN}="))
                chains[bucket] = (
                    [batch_id] if bucket in to_compact else [*chains[bucket], batch_id]
                )
            _write_batch_metadata(folder, chains, snapshot, note)

        rows = updates.hint("rebalance", BUCKET_COLUMN)
        self.store.append(self.table, rows, batch_id, [BUCKET_COLUMN], write_metadata)

    def snapshot(self, rows: DataFrame, note: object = None) -> None:
        """Like `record`, but replace the whole table and write without a shuffle.

        Snapshots are not bucketed, so reading a bucket scans the full snapshot until compaction.
        """
        batch_id = self.store.next_batch(self.table)
        chains = [[batch_id] for _ in self._layout(batch_id)[0]]
        write_metadata = partial(
            _write_batch_metadata, chains=chains, snapshot=batch_id, note=note
        )
        self.store.append(
            self.table, rows.to(self.schema), batch_id, (), write_metadata, _ALL_BUCKETS
        )

    def current(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current table, optionally filtered to the keys in `keys`."""
        return self.before(self.store.next_batch(self.table), keys)

    def before(self, batch_id: int, keys: DataFrame | None = None) -> DataFrame:
        """Like `current`, but as of the start of a batch. Only the buckets for `keys` are read."""
        chains, snapshot = self._layout(batch_id)
        if keys is None or not any(chains):
            return self._read(chains, snapshot, range(len(chains))).drop(BUCKET_COLUMN)
        keys = keys.select(*self.keys)
        rows = self._read(
            chains, snapshot, _collect_buckets(self._bucketed(keys, chains))
        )
        return semi_join(rows.drop(BUCKET_COLUMN), keys, self.keys)

    def written_since(self, batch_id: int) -> DataFrame:
        """Return the rows written from `batch_id` onward, which cover every key changed since."""
        folders = (
            f"{BATCH_COLUMN}={n}"
            for n in range(batch_id, self.store.next_batch(self.table))
        )
        return self._read_folders(folders).select(self.schema.names)

    def note(self) -> object:
        """Return the latest batch's note, or None if there are no batches."""
        next_batch_id = self.store.next_batch(self.table)
        return self._description(next_batch_id - 1)["note"] if next_batch_id else None

    def _layout(self, batch_id: int) -> tuple[list[list[int]], int | None]:
        """Return the bucket chains and latest snapshot batch ID as of the start of a batch."""
        if batch_id == 0:
            return [
                [] for _ in range(get_fixed_partition_count(self.store.spark))
            ], None
        metadata = self._description(batch_id - 1)
        return metadata["chains"], metadata.get("snapshot")

    def _description(self, batch_id: int) -> dict:
        path = (
            self.store.root
            / f"{self.table}/{BATCH_COLUMN}={batch_id}/{_BATCH_METADATA_FILE}"
        )
        return json.loads(path.read_text())

    def _bucketed(self, rows: DataFrame, chains: list[list[int]]) -> DataFrame:
        return rows.withColumn(
            BUCKET_COLUMN, pmod(xxhash64(*self.keys), len(chains)).cast("int")
        )

    def _read(
        self, chains: list[list[int]], snapshot: int | None, buckets: Iterable[int]
    ) -> DataFrame:
        bucket_paths = {
            b: [f"{BATCH_COLUMN}={n}/{BUCKET_COLUMN}={b}" for n in chains[b]]
            for b in buckets
            if chains[b]
        }
        snapshot_buckets = {
            bucket for bucket in bucket_paths if chains[bucket][0] == snapshot
        }
        base = self._read_folders(
            bucket_paths[b][0] for b in bucket_paths.keys() - snapshot_buckets
        ).drop(BATCH_COLUMN)
        if snapshot_buckets:
            rows = self._read_folders(
                [f"{BATCH_COLUMN}={snapshot}/{_ALL_BUCKETS}"]
            ).drop(BATCH_COLUMN)
            rows = self._bucketed(rows, chains)
            if len(snapshot_buckets) < len(chains):
                rows = rows.filter(col(BUCKET_COLUMN).isin(snapshot_buckets))
            base = base.union(rows)
        if not (
            delta_paths := [
                path for paths in bucket_paths.values() for path in paths[1:]
            ]
        ):
            return base
        deltas = self._read_folders(delta_paths)
        if any(len(paths) > 2 for paths in bucket_paths.values()):
            latest_batches = deltas.groupBy(*self.keys).agg(
                F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
            )
            deltas = lookup(
                deltas,
                latest_batches,
                [*self.keys, BATCH_COLUMN],
                "semi",
                match_nulls=True,
            )
        return self._overlay(base, deltas.drop(BATCH_COLUMN))

    def _read_folders(self, folders: Iterable[str]) -> DataFrame:
        schema = StructType(
            [*self.schema.fields, StructField(BUCKET_COLUMN, IntegerType())]
        )
        return self.store.read_batches(self.table, schema, folders)

    def _overlay(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        return anti_join(base, updates, self.keys).unionByName(updates)


def _write_batch_metadata(
    folder: HadoopPath, chains: list[list[int]], snapshot: int | None, note: object
) -> None:
    metadata = {"chains": chains, "snapshot": snapshot, "note": note}
    (folder / _BATCH_METADATA_FILE).write_text(json.dumps(metadata))


def _collect_buckets(rows: DataFrame) -> set[int]:
    return {bucket for (bucket,) in rows.select(BUCKET_COLUMN).distinct().collect()}
