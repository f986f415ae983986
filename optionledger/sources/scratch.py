"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from optionledger.session import is_local
from optionledger.sources.filesystem import HadoopPath

# `materialize` uses the active `temporary_scratch` folder, falling back to a per-application one.
_temporary_folder: ContextVar[HadoopPath | None] = ContextVar(
    "temporary_scratch", default=None
)
_application_folders: dict[tuple[str, str], HadoopPath] = {}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{_get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared folder and read it back.

    The result has no lineage, survives executor loss, and has a known size that Spark uses to
    decide whether to broadcast it. By default, the files are kept until the application exits.
    """
    spark = rows.sparkSession
    path = f"{_temporary_folder.get() or _get_application_folder(spark)}/scratch-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete data this thread materialized in the block. Consume or save results first."""
    with HadoopPath(spark, _get_shared_folder(spark)).temporary_child("run-") as folder:
        token = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def _get_application_folder(spark: SparkSession) -> HadoopPath:
    shared_dir = _get_shared_folder(spark)
    key = spark.sparkContext.applicationId, shared_dir
    if key not in _application_folders:
        _application_folders[key] = HadoopPath(spark, shared_dir).child_until_exit(
            "application-"
        )
    return _application_folders[key]


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="optionledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/optionledger"
