"""Convert files and tabular rows to the raw layer: one JSON object per record in `content`."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode_outer,
    get,
    left,
    length,
    lit,
    raise_error,
    size,
    struct,
    to_json,
    url_decode,
    url_encode,
)

from optionledger.functions import delimited
from optionledger.sources.catalog import Source

CSV_SUFFIX = ".csv"


def split_files(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode each file's `body` into one row per record, with `delimiter`, `header` and `fields`.

    The delimiter is inferred from the header unless a `delimiter` column provides it.
    With `keep_empty`, a file without records produces one row with null `fields`.
    """
    delimiter = col("delimiter")
    records = col("_records")
    explode = explode_outer if keep_empty else F.explode
    return (
        _with_delimiter(files)
        .withColumn("_records", delimited.split_records(col("body"), delimiter))
        .withColumn("header", delimited.split_fields(get(records, 0), delimiter))
        .withColumn("_record", explode(F.slice(records, 2, size(records))))
        .withColumn("fields", delimited.split_fields(col("_record"), delimiter))
        .drop("body", "_records", "_record")
    )


def with_header(files: DataFrame) -> DataFrame:
    """Replace `body` with `delimiter` and `header`, dropping files that have no header."""
    delimiter = col("delimiter")
    header_record = array_compact(array(delimited.first_record(col("body"), delimiter)))
    return (
        _with_delimiter(files)
        .withColumn("_record", F.explode(header_record))
        .withColumn("header", delimited.split_fields(col("_record"), delimiter))
        .drop("body", "_record")
    )


def files_to_raw(
    files: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Convert delimited files to raw rows. Extra columns may reference `split_files` output."""
    content = delimited.to_document(col("header"), col("fields"))
    return _select_raw_columns(split_files(files), content, extra_columns)


def landing_files_to_raw(landing_files: DataFrame) -> DataFrame:
    """Convert all landing zone CSV files to raw rows with `file_id`, `source` and `fields`."""
    file_name = col("file_name")
    lineage = {
        "file_id": col("file_id"),
        "source": left(file_name, length(file_name) - len(CSV_SUFFIX)),
        "fields": col("fields"),
    }
    raw = files_to_raw(landing_files.filter(file_name.endswith(CSV_SUFFIX)), lineage)
    return raw.select(*lineage, "content")


def write_partitioned_by_source(
    raw: DataFrame, write: Callable[..., DataFrame]
) -> DataFrame:
    """Write raw rows partitioned by source using `write(df, partition_by)`, and return them.

    Source names come from senders, so they are URL-encoded in partition paths. An empty name
    reads back as null and is restored to an empty string.
    """
    stored_df = write(
        raw.withColumn("source", url_encode("source")), partition_by=["source"]
    )
    return stored_df.withColumn("source", url_decode("source")).fillna({"source": ""})


def source_to_raw(
    landing_files: DataFrame,
    source: Source,
    extra_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Convert the landing zone files that exactly match the source's file name to raw rows."""
    files = landing_files.filter(col("file_name") == source.file_name)
    return files_to_raw(
        files.withColumn("delimiter", lit(source.delimiter)), extra_columns
    )


def texts_to_raw(
    texts: DataFrame, source: Source, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Convert a table with one string column per field to raw JSON rows keyed by header name."""
    record = struct(*[col(field.column).alias(field.header) for field in source.fields])
    return _select_raw_columns(
        texts, to_json(record, {"ignoreNullFields": "false"}), extra_columns
    )


def require_content(raw: DataFrame) -> DataFrame:
    """Fail on null `content`, and mark the column as non-nullable."""
    null_content_error = raise_error("A raw record has no content")
    return raw.withColumn("content", coalesce("content", null_content_error, lit("")))


def _with_delimiter(files: DataFrame) -> DataFrame:
    normalized_df = files.withColumn("body", delimited.normalize(col("body")))
    explicit_delimiter = col("delimiter") if "delimiter" in files.columns else lit(None)
    inferred_delimiter = delimited.find_delimiter(col("body"))
    return normalized_df.withColumn(
        "delimiter", coalesce(explicit_delimiter, inferred_delimiter)
    )


def _select_raw_columns(
    records: DataFrame, content: Column, extra_columns: Mapping[str, Column] | None
) -> DataFrame:
    """Select `content` and the extra columns, ignoring any extra column also named `content`."""
    extras = (extra_columns or {}).items()
    return records.select(
        content.alias("content"),
        *[value.alias(name) for name, value in extras if name.lower() != "content"],
    )
