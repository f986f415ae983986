"""Batch and streaming transformations for the record-level sales and cost feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnull,
    lit,
    struct,
    when,
)

from optionledger.functions.times import add_hours
from optionledger.operators import layers
from optionledger.operators.costing import COST_KEYS
from optionledger.operators.joins import lookup
from optionledger.sources.catalog import COSTS, SALES
from optionledger.sources.scratch import materialize
from optionledger.sources.store import TableStore

# Deduplication key: feed rows matching on these columns are deliveries of the same record.
RECORD_COLUMNS = ("row_id", "extracted_at", "content")
ENVELOPE_COLUMNS = ("row_id", "extracted_at", "landed_at")

UNDATED = "undated"


def route_sales(feed: DataFrame) -> DataFrame:
    """Add `route` and the cleaned sale columns to the rows of the sales feed."""
    return layers.route_records(layers.unpack(feed, SALES), SALES)


def route_revisions(feed: DataFrame) -> DataFrame:
    """Add `route` and the cleaned cost columns to the rows of the cost feed.

    A valid revision requires a model, option code, cost and effective time (`extracted_at`).
    """
    routed = layers.route_records(layers.unpack(feed, COSTS), COSTS)
    has_missing_field = (
        isnull("model") | isnull("option_code") | isnull("material_cost")
    )
    routed = reroute(routed, has_missing_field, layers.MISSING_FIELD)
    return reroute(routed, isnull("extracted_at"), UNDATED)


def reroute(routed: DataFrame, condition: Column, route: str) -> DataFrame:
    """Assign `route` to currently valid rows that match `condition`."""
    updated_route = when(_is_valid() & condition, route).otherwise(col("route"))
    return routed.withColumn("route", updated_route)


def materialize_batch(routed: DataFrame) -> DataFrame:
    """Materialize a batch for writing to multiple tables, setting `content` to null on valid rows."""
    return materialize(routed.withColumn("content", when(~_is_valid(), col("content"))))


def filter_valid(routed: DataFrame) -> DataFrame:
    """Return the valid rows without the `route` column."""
    return routed.filter(_is_valid()).drop("route")


def quarantined(routed: DataFrame) -> DataFrame:
    """Return the invalid rows in raw form, with their route as `reason` and a load timestamp."""
    return routed.filter(~_is_valid()).select(
        *ENVELOPE_COLUMNS,
        "content",
        col("route").alias("reason"),
        current_timestamp().alias("load_ts")
    )


def add_to_quarantine(store: TableStore, table: str, routed: DataFrame) -> None:
    """Append invalid rows to an error table, skipping those written by an earlier run."""
    invalid_df = quarantined(routed)
    batch_id = store.next_batch(table)
    if batch_id > 0:
        dedup_keys = [*ENVELOPE_COLUMNS, "content"]
        existing_df = store.read(table).select(dedup_keys).distinct()
        invalid_df = lookup(
            invalid_df, existing_df, dedup_keys, "anti", match_nulls=True
        )
    store.append(table, invalid_df, batch_id)


def union_valid_and_rejected(valid_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Union a structured table with its error table, tagging each row with its `route`."""
    return valid_df.withColumn("route", lit(layers.VALID)).unionByName(
        rejected_df.withColumnRenamed("reason", "route"), allowMissingColumns=True
    )


def landed_within(hours: int) -> Column:
    """Return whether a row landed at most `hours` after extraction; false if either time is null."""
    return coalesce(col("landed_at") <= add_hours("extracted_at", hours), lit(False))


def deduplicate_revisions(revisions: DataFrame) -> DataFrame:
    """Keep one revision per model, code and `extracted_at`, by highest `row_id`, then cost."""
    return (
        revisions.groupBy(*COST_KEYS, "extracted_at")
        .agg(F.max(struct("row_id", "material_cost")).alias("winner"))
        .select(*COST_KEYS, "extracted_at", "winner.*")
    )


def _is_valid() -> Column:
    return col("route") == layers.VALID
