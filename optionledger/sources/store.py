"""Output storage: plain Parquet tables, staged so that readers never see partial writes."""

import time
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from optionledger.sources.filesystem import HadoopPath
from optionledger.sources.scratch import new_scratch_path

BATCH_COLUMN = "batch"

_STAGING_PREFIX = "_staging-"
_REPLACED_DIR = "_replaced"
_PARTS_SUFFIX = ".parts"
_STAMP_PREFIX = "_stamp-"

# Parquet compresses per page and falls back to plain encoding once a dictionary exceeds 1 MB. With
# the defaults, storage per row grows with the cardinality of the codes and descriptions.
_FULL_TABLE_PARQUET_OPTIONS = {
    "parquet.page.size": 8 * 1024 * 1024,
    "parquet.page.row.count.limit": 200_000,
    "parquet.dictionary.page.size": 16 * 1024 * 1024,
    "parquet.compression.codec.zstd.level": 9,
}


class TableStore:
    """A folder with one Parquet table per subfolder.

    Rows are written to a staging folder and renamed into place. A replaced table is archived in
    `_replaced/<table>/`. Runs never delete each other's output; `leftovers` lists the paths that
    are safe to clean up. If `root_dir` is omitted, a new folder in `spark.checkpoint.dir` is used.
    """

    def __init__(self, spark: SparkSession, root_dir: str | None = None):
        self.spark = spark
        self.root = HadoopPath(spark, root_dir or new_scratch_path(spark, "tables"))

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read the table's current version. An empty partitioned table requires `schema`."""
        return self.spark.read.load(str(self._current(table)), "parquet", schema)

    def exists(self, table: str) -> bool:
        return self._current(table).exists()

    def stamp(self, table: str) -> str | None:
        """Return the version stamp from the table's marker file, if any."""
        markers = self._current(table).children(f"{_STAMP_PREFIX}*")
        return next((name.removeprefix(_STAMP_PREFIX) for name in markers), None)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        stamp: str | None = None,
    ) -> DataFrame:
        """Create or overwrite the table and return it. `rows` may read from the same table."""
        target = self.root / table
        with self.root.temporary_child(_STAGING_PREFIX) as staging_dir:
            _create_full_table_writer(rows).partitionBy(list(partition_by)).parquet(
                str(staging_dir)
            )
            if stamp is not None:
                (staging_dir / f"{_STAMP_PREFIX}{stamp}").touch()
            if target.exists():
                target.move_to(self._retired(table))
            staging_dir.move_to(target)
        return (
            self.spark.read.schema(rows.schema)
            .parquet(str(target))
            .select(rows.columns)
        )

    def replace_parts(
        self, table: str, rows: DataFrame, partition_ids: Iterable[int]
    ) -> None:
        """Replace the part files for `partition_ids` with those from `rows`, one at a time.

        Other files are neither read nor written. This is not atomic: until it completes, the table
        mixes old and new data, which the caller should indicate with `restamp`.
        """
        target = self.root / table
        archive_dir = self._retired(table + _PARTS_SUFFIX)
        with self.root.temporary_child(_STAGING_PREFIX) as staging_dir:
            _create_writer(rows).parquet(str(staging_dir))
            padded_ids = {f"{partition_id:05}" for partition_id in partition_ids}
            for source, destination in ((target, archive_dir), (staging_dir, target)):
                for name in source.children("part-*"):
                    if name.split("-")[1] in padded_ids:
                        (source / name).move_to(destination / name)

    def restamp(self, table: str, stamp: str) -> None:
        """Update the table's version stamp, if it has one."""
        folder = self._current(table)
        old_stamp = self.stamp(table)
        if old_stamp not in (None, stamp):
            (folder / f"{_STAMP_PREFIX}{old_stamp}").move_to(
                folder / f"{_STAMP_PREFIX}{stamp}"
            )

    def append(
        self,
        table: str,
        rows: DataFrame,
        batch_id: int,
        partition_by: Sequence[str] = (),
        before_commit: Callable[[HadoopPath], None] = lambda staging_dir: None,
        subfolder: str = "",
    ) -> None:
        """Idempotently append the rows as partition `batch=<n>`.

        The rows are computed even if the batch exists, because a replayed stream must update its
        state. `before_commit` may add files to the staging folder before it becomes visible.
        """
        target = self.root / f"{table}/{BATCH_COLUMN}={batch_id}"
        with self.root.temporary_child(_STAGING_PREFIX) as staging_dir:
            _create_writer(rows).partitionBy(list(partition_by)).parquet(
                str(staging_dir / subfolder)
            )
            if not target.exists():
                before_commit(staging_dir)
                staging_dir.move_to(target)

    def append_within(
        self, table: str, column: str, rows: DataFrame, batch_id: int
    ) -> None:
        """Like `append`, but to `<column>=<value>/batch=<n>`. Retries add missing partitions."""
        with self.root.temporary_child(_STAGING_PREFIX) as staging_dir:
            _create_writer(rows.hint("rebalance", column)).partitionBy(column).parquet(
                str(staging_dir)
            )
            for name in staging_dir.children(f"{column}=*"):
                target = self.root / f"{table}/{name}/{BATCH_COLUMN}={batch_id}"
                if not target.exists():
                    (staging_dir / name).move_to(target)

    def next_batch(self, table: str) -> int:
        """Return the table's next batch ID, or 0 if it has no batches."""
        names = (self.root / table).children(f"{BATCH_COLUMN}=*")
        return max(
            (int(name.removeprefix(f"{BATCH_COLUMN}=")) + 1 for name in names),
            default=0,
        )

    def read_batches(
        self, table: str, schema: StructType, folders: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the given subfolders (default: all) with the `batch` column. May return no rows."""
        schema = StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])
        table_dir = self.root / table
        base_path = str(table_dir)
        if folders is None:
            paths = [base_path] if table_dir.exists() else []
        else:
            paths = [f"{base_path}/{folder}" for folder in folders]
        if paths:
            return (
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*paths)
            )
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(0).select(null_columns).limit(0)

    def leftovers(self) -> list[str]:
        """List unused paths: archived table data and staging folders orphaned by killed runs.

        Lock the folder first, or the staging folders of a running job are listed too.
        """
        paths = [
            str(self.root / name) for name in self.root.children(f"{_STAGING_PREFIX}*")
        ]
        for table in (self.root / _REPLACED_DIR).children():
            archive_dir = self.root / f"{_REPLACED_DIR}/{table}"
            active_path = (
                None if table.endswith(_PARTS_SUFFIX) else str(self._current(table))
            )
            paths += {str(archive_dir / name) for name in archive_dir.children()} - {
                active_path
            }
        return sorted(paths)

    def _retired(self, table: str) -> HadoopPath:
        return self.root / f"{_REPLACED_DIR}/{table}/{time.time_ns()}"

    def _current(self, table: str) -> HadoopPath:
        table_dir = self.root / table
        if table_dir.exists():
            return table_dir
        # If a run stopped between the two renames in `replace`, the last version is in the archive.
        archive_dir = self.root / f"{_REPLACED_DIR}/{table}"
        versions = archive_dir.children()
        return archive_dir / max(versions, key=int) if versions else table_dir


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer using Zstandard for long-term storage, unless the session sets a codec."""
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return rows.write.option("compression", codec)


def _create_full_table_writer(rows: DataFrame) -> DataFrameWriter:
    """Like `_create_writer`, with larger page and dictionary sizes unless the session sets them."""
    writer = _create_writer(rows)
    conf = rows.sparkSession.conf
    for key, value in _FULL_TABLE_PARQUET_OPTIONS.items():
        if (
            conf.get(key, None) is None
            and conf.get(f"spark.hadoop.{key}", None) is None
        ):
            writer = writer.option(key, value)
    return writer
