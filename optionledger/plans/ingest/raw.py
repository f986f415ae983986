"""Ingestion into the raw layer, which stores every record as JSON and requires no schema."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, count, isnull, lit

from optionledger.functions import documents
from optionledger.operators import layers, records
from optionledger.operators.joins import lookup
from optionledger.sources.catalog import SALES
from optionledger.sources.inputs import LANDING_FILES, STAGED_LINES, read_table
from optionledger.sources.store import TableStore

RAW_RECORDS = "raw_records"
STAGED_RAW = "staged_raw"
REJECTED_FILES = "staged_rejected_files"


def csv_files_to_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the records of every landed CSV file as JSON to one table partitioned by source.

    Each file is read with its own delimiter and header. Records with too few or too many fields
    are kept.
    """
    raw = records.landing_files_to_raw(read_table(spark, data_dir, LANDING_FILES))
    store = TableStore(spark, output_dir)
    return records.write_partitioned_by_source(raw, partial(store.replace, RAW_RECORDS))


def json_lines_to_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the staged newline-delimited JSON files, accepting or rejecting each file in full."""
    return load_json_lines(
        read_table(spark, data_dir, STAGED_LINES), TableStore(spark, output_dir)
    )


def load_json_files(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Load a file, directory or glob like `json_lines_to_raw`, using file paths as `file_id`."""
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_id"), col("value").alias("line")
    )
    return load_json_lines(lines, TableStore(spark, output_dir))


def load_json_lines(lines: DataFrame, store: TableStore) -> DataFrame:
    """Parse (`file_id`, `line`) rows and write their `content` strings to the raw layer.

    Blank lines are skipped. A file is rejected if any other line is not a JSON object with a string
    `content` field. `REJECTED_FILES` lists the rejected files with their malformed line counts.
    """
    non_blank_lines = lines.filter(btrim("line", lit(" \t")) != "")
    content = documents.string(col(layers.DOCUMENT), lit("content"))
    parsed = layers.with_document(non_blank_lines, "line").select(
        "file_id", content.alias("content")
    )
    rejected_files = store.replace(
        REJECTED_FILES,
        parsed.filter(isnull("content"))
        .groupBy("file_id")
        .agg(count("*").alias("bad_lines")),
    )
    valid = lookup(parsed, rejected_files, ["file_id"], "anti")
    return store.replace(STAGED_RAW, records.require_content(valid))


def raw_extra_columns(
    spark: SparkSession,
    data_dir: str,
    extra_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Serialize the sales extract to raw JSON, adding any `extra_columns` alongside `content`.

    Extra columns let readers filter without parsing the JSON. One named `content` is ignored.
    """
    return records.texts_to_raw(
        read_table(spark, data_dir, SALES.name), SALES, extra_columns
    )
