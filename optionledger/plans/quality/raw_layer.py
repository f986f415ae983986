"""Checks on the JSON documents of the raw layer and the feeds."""

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    isnull,
    lit,
    size,
    struct,
    when,
)

from optionledger.functions import documents, numbers, text
from optionledger.operators import layers
from optionledger.sources.catalog import CORE_SOURCES, COSTS, SALES, FieldType, Source
from optionledger.sources.inputs import read_table

# Ordered from narrowest to widest. A key's inferred type is the widest among its values.
_VALUE_TYPES = ["none", "bigint", "decimal", "string", "nested"]


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw, structured and error row counts per source to check that no rows are lost."""

    def reconcile(raw: DataFrame, source: Source) -> DataFrame:
        is_structured = col("kept")
        is_error = col("reported")
        classified = layers.unpack(raw, source).select(
            text.digest("content").alias("digest"),
            layers.is_complete(source).alias("kept"),
            layers.error_reason(source).isNotNull().alias("reported"),
        )
        return classified.agg(
            count("*").alias("raw_rows"),
            count_if(is_structured).alias("structured_rows"),
            count_if(is_error).alias("error_rows"),
            count_if(is_structured & is_error).alias("in_both"),
            count_if(~is_structured & ~is_error).alias("in_neither"),
            (count("*") - count_distinct("digest")).alias("repeated_rows"),
        ).withColumn("error_share", numbers.ratio("error_rows", "raw_rows"))

    return _union_source_reports(spark, data_dir, reconcile)


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count error rows by failing field and cause, so that data producers can fix them.

    `sole_fault_rows` counts the rows with no other error, which fixing that cause would resolve.
    """

    def count_errors(raw: DataFrame, source: Source) -> DataFrame:
        checks = [
            struct(lit(field).alias("field"), cause.alias("cause"))
            for field, cause in _rejection_causes(source)
        ]
        failed_checks = F.filter(
            array(*checks), lambda check: check["cause"].isNotNull()
        )
        errors = layers.with_document(layers.filter_error_rows(raw, source))
        return (
            layers.with_columns_evaluated_once(errors, {"faults": failed_checks})
            .select((size("faults") == 1).alias("sole"), inline("faults"))
            .groupBy("field", "cause")
            .agg(
                count("*").alias("row_count"), count_if("sole").alias("sole_fault_rows")
            )
        )

    return _union_source_reports(spark, data_dir, count_errors)


def raw_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source's JSON keys, whether they are expected, and their inferred types."""

    def profile_keys(raw: DataFrame, source: Source) -> DataFrame:
        document = col(layers.DOCUMENT)
        key = col("json_key")
        line = col("line")
        type_index = (
            when(documents.is_nested(document, key), _VALUE_TYPES.index("nested"))
            .when(line.isNull(), _VALUE_TYPES.index("none"))
            .when(numbers.parse_whole(line).isNotNull(), _VALUE_TYPES.index("bigint"))
            .when(numbers.parse_amount(line).isNotNull(), _VALUE_TYPES.index("decimal"))
            .otherwise(_VALUE_TYPES.index("string"))
        )
        return (
            layers.with_document(raw)
            .withColumn("json_key", explode(documents.keys(document)))
            .withColumn("line", text.first_line(documents.scalar(document, key)))
            .withColumn("width", type_index)
            .groupBy(key)
            .agg(
                key.isin(source.headers).alias("expected"),
                count("*").alias("row_count"),
                count_if(col("width") == _VALUE_TYPES.index("none")).alias(
                    "empty_rows"
                ),
                get(lit(_VALUE_TYPES), F.max("width")).alias("value_type"),
            )
        )

    return _union_source_reports(spark, data_dir, profile_keys)


def unreadable_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unparseable numbers in the feeds that would fail a strict load, with arrival times."""

    def find_unparseable_numbers(source: Source) -> DataFrame:
        checks = [
            struct(
                lit(field.header).alias("field"),
                layers.unreadable_number_text(field).alias("bad_text"),
            )
            for field in source.fields
            if field.is_number
        ]
        return (
            layers.unpack(read_table(spark, data_dir, source.feed_table), source)
            .filter(layers.is_complete(source))
            .select("landed_at", inline(array(*checks)))
            .withColumn("source", lit(source.feed_table))
            .dropna(subset="bad_text")
        )

    return (
        find_unparseable_numbers(SALES)
        .unionByName(find_unparseable_numbers(COSTS))
        .groupBy("source", "field", "bad_text")
        .agg(
            count("*").alias("row_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def _rejection_causes(source: Source) -> Iterator[tuple[str, Column]]:
    """Yield `(field, cause)` for each validation check. The cause is null if the check passes."""
    document = col(layers.DOCUMENT)
    if any(field.required for field in source.fields):
        yield "*", when(~documents.is_object(document), "invalid_json")
    for field in source.fields:
        if field.required:
            key = lit(field.header)
            cause = (
                when(~documents.has_key(document, key), "missing_key")
                .when(documents.is_nested(document, key), "not_scalar")
                .when(isnull(field.column), "null_value")
                .otherwise("empty")
            )
            is_missing = documents.is_object(document) & ~text.has_line(field.column)
            yield field.header, when(is_missing, cause)
        if field.kind is FieldType.PARAGRAPH:
            yield field.header, when(layers.has_line_break(field), "newline")


def _union_source_reports(
    spark: SparkSession,
    data_dir: str,
    build_report: Callable[[DataFrame, Source], DataFrame],
) -> DataFrame:
    """Run a report on each raw table and union the results, with a leading `source` column."""
    reports = (
        build_report(read_table(spark, data_dir, source.raw_table), source).select(
            lit(source.name).alias("source"), "*"
        )
        for source in CORE_SOURCES
    )
    return reduce(DataFrame.unionByName, reports)
