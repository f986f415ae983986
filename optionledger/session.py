"""SparkSession setup for the CLI and tests. The jobs also run in any other session."""

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

# Config that must be set before the session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use a shuffled hash join to avoid sorting the sales when all build-side partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Cleaning is CPU-intensive, so even small files benefit from being split across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = threading.Lock()


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from `spark-submit`."""
    builder = SparkSession.builder.appName("optionledger")
    spark = builder.config(map=STARTUP_CONFIG | dict(config or {})).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_CONFIG.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. Streams started in the block keep them."""
    defaults = {
        # None of the streaming queries depend on a watermark to emit results.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        # Every micro-batch commits every state partition, and Spark defaults to 200 of them.
        "spark.sql.shuffle.partitions": str(get_fixed_partition_count(spark)),
    }
    with _stream_start_lock, ExitStack() as stack:
        for key in defaults.keys() - spark.conf.getAll.keys():
            spark.conf.set(key, defaults[key])
            stack.callback(spark.conf.unset, key)
        yield


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for fixed layouts: cores if local, else shuffle partitions."""
    if is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
