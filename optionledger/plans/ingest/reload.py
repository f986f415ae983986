"""Reload the tables from delivered full extracts and log the outcome of every delivery."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    forall,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from optionledger.operators import layers, records
from optionledger.operators.costing import CostRule, is_definitely_unlisted
from optionledger.operators.joins import lookup
from optionledger.plans.ingest.load import RETRY_SECONDS, LoadRun
from optionledger.sources.catalog import CORE_SOURCES, COSTS, SALES, Source
from optionledger.sources.claim import claimed
from optionledger.sources.inputs import EXTRACT_FILES, read_table
from optionledger.sources.scratch import materialize
from optionledger.sources.store import TableStore

RUN_LOG = "delivery_run_log"

# Maximum time to wait for a delivery's remaining files after its first file arrives.
DELIVERY_TIMEOUT_SECONDS = 10_000

_MEASURES = ("raw_rows", "error_rows", "profit_rows", "profit")


def delivery_reload_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retry_seconds: float = RETRY_SECONDS,
) -> DataFrame:
    """Log each delivery's load outcome and write all ten tables for the latest successful one.

    A delivery is `incomplete` if a source's file has not landed within `DELIVERY_TIMEOUT_SECONDS`
    of its first file, `failed` if a retained record has an unparseable number, and otherwise
    `loaded`. Only `loaded` deliveries report counts and profit. All deliveries are evaluated in one
    batch, each against its own cost rows, and only the one flagged `is_current` is written. If none
    is `loaded`, only the run log is updated.
    """
    files = read_table(spark, data_dir, EXTRACT_FILES)
    deliveries = materialize(_summarize_deliveries(files))
    files = lookup(files, deliveries.filter("complete"), ["delivery_id"], "inner")
    files = files.filter(_is_on_time(col("landed_at"), col("started_at")))
    routed = {
        source: materialize(_route_source_records(files, source))
        for source in CORE_SOURCES
    }

    is_loaded = col("complete") & ~coalesce("unreadable", lit(False))
    status = (
        when(is_loaded, "loaded")
        .when(col("complete"), "failed")
        .otherwise("incomplete")
    )
    runs = materialize(
        deliveries.join(_count_delivery_rows(routed), "delivery_id", "left")
        .join(
            _compute_delivery_profits(routed[SALES], routed[COSTS]),
            "delivery_id",
            "left",
        )
        .fillna(0, _MEASURES[:-1])
        .select(
            "delivery_id",
            "started_at",
            status.alias("status"),
            *[when(is_loaded, col(name)).alias(name) for name in _MEASURES],
        )
    )
    latest_delivery = max_by("delivery_id", struct("started_at", "delivery_id"))
    [current_delivery_id] = (
        runs.filter("status = 'loaded'").agg(latest_delivery).first()
    )
    is_current = col("delivery_id").eqNullSafe(current_delivery_id)

    load = LoadRun(TableStore(spark, output_dir), retry_seconds=retry_seconds)
    with claimed(load.store.root):
        if current_delivery_id is not None:
            load.from_landed(files.filter(is_current))
        return load.write(RUN_LOG, lambda: runs.withColumn("is_current", is_current))


def _summarize_deliveries(files: DataFrame) -> DataFrame:
    """Return each delivery's start time and whether it was `complete` within the timeout."""
    arrival_times = [
        F.min(when(col("file_name") == source.file_name, col("landed_at")))
        for source in CORE_SOURCES
    ]
    return (
        files.groupBy("delivery_id")
        .agg(
            F.min("landed_at").alias("started_at"),
            array(arrival_times).alias("arrivals"),
        )
        .withColumn(
            "complete",
            forall("arrivals", lambda ts: _is_on_time(ts, col("started_at"))),
        )
        .drop("arrivals")
    )


def _is_on_time(landed_at: Column, started_at: Column) -> Column:
    delay_micros = unix_micros(landed_at) - unix_micros(started_at)
    return landed_at.isNotNull() & (
        delay_micros <= DELIVERY_TIMEOUT_SECONDS * 1_000_000
    )


def _route_source_records(files: DataFrame, source: Source) -> DataFrame:
    """Return a source's records with `delivery_id`, `route` and `is_error` columns."""
    raw = records.source_to_raw(files, source, {"delivery_id": col("delivery_id")})
    unpacked = layers.unpack(raw, source).drop("content")
    flagged = unpacked.withColumn("is_error", layers.error_reason(source).isNotNull())
    return layers.route_records(flagged, source)


def _count_delivery_rows(routed: dict[Source, DataFrame]) -> DataFrame:
    outcomes = (df.select("delivery_id", "route", "is_error") for df in routed.values())
    return (
        reduce(DataFrame.union, outcomes)
        .groupBy("delivery_id")
        .agg(
            count("*").alias("raw_rows"),
            count_if("is_error").alias("error_rows"),
            bool_or(col("route") == layers.UNREADABLE_NUMBER).alias("unreadable"),
        )
    )


def _compute_delivery_profits(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Apply the cost rule to all deliveries at once, namespacing option codes by delivery ID."""

    def namespace_valid_codes(df: DataFrame, code_column: str) -> DataFrame:
        valid = df.filter(col("route") == layers.VALID)
        return valid.withColumn(
            code_column, concat("delivery_id", lit(":"), code_column)
        )

    cost_counts = costs.groupBy("delivery_id").agg(
        count("*").alias("cost_rows"), count("option_code").alias("named_rows")
    )
    rule = replace(
        CostRule.of(namespace_valid_codes(costs, "option_code").select(COSTS.columns)),
        unlisted_is_certain=is_definitely_unlisted(
            zeroifnull("cost_rows"), col("named_rows")
        ),
    )
    sales = lookup(
        namespace_valid_codes(sales, "options_code"),
        materialize(cost_counts),
        ["delivery_id"],
    )
    return (
        rule.totals_per_pair(sales, *cost_counts.columns)
        .groupBy("delivery_id")
        .agg(F.sum("row_count").alias("profit_rows"), F.sum("profit").alias("profit"))
    )
