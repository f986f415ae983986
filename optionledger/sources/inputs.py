"""Readers for input tables, each a Parquet file or folder at `<data_dir>/<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from optionledger.sources.catalog import CORE_SOURCES, COSTS, LIST_PRICES, SALES

LANDING_FILES = "landing_files"
EXTRACT_FILES = "extract_files"
STAGED_LINES = "staged_lines"
PRICE_LIST = "price_list"

_FEED_SCHEMA = (
    "row_id bigint, extracted_at timestamp, landed_at timestamp, content string"
)
_FILES_SCHEMA = "file_id bigint, delivery_id bigint, file_name string, landed_at timestamp, body string"

# Explicit schemas skip inference from file footers and read timezone-naive timestamps as UTC.
SCHEMAS = {
    **{
        s.name: ", ".join(f"{column} string" for column in s.columns)
        for s in CORE_SOURCES
    },
    **{s.raw_table: "content string" for s in CORE_SOURCES},
    SALES.feed_table: _FEED_SCHEMA,
    COSTS.feed_table: _FEED_SCHEMA,
    LANDING_FILES: _FILES_SCHEMA,
    EXTRACT_FILES: _FILES_SCHEMA,
    PRICE_LIST: ", ".join(f"{column} string" for column in LIST_PRICES.columns),
    STAGED_LINES: "file_id bigint, line_no bigint, line string",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that also picks up newly added files."""
    # By default, the file source ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{table}}}.parquet")
