"""Merge redelivered vehicle records into the stored sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, isnotnull, isnull, lit
from pyspark.sql.types import StructType

from optionledger.functions.text import digest
from optionledger.operators import feeds
from optionledger.operators.joins import lookup
from optionledger.plans.extracts import read_sales
from optionledger.sources.catalog import SALES
from optionledger.sources.changelog import ChangeLog
from optionledger.sources.claim import claimed
from optionledger.sources.inputs import read_table
from optionledger.sources.scratch import materialize
from optionledger.sources.store import TableStore

CURRENT_SALES = f"{SALES.name}_current"
REJECTED_SALES = f"{CURRENT_SALES}_error"

BLANK_VIN = "blank_vin"

# Lineage columns identifying the source feed record; null for rows from the initial extract.
_LINEAGE_SCHEMA = "extracted_at timestamp, row_id bigint, content_digest binary"


def vehicle_redelivery_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the sales feed into the stored sales table, initialized from the current extract.

    `extracted_at` is null for rows that still come from that extract.
    """
    store = TableStore(spark, output_dir)
    with claimed(store.root):
        initialize_sales(store, data_dir)
        merge_sales(store, read_table(spark, data_dir, SALES.feed_table))
    return get_sales_change_log(store).current().select(*SALES.columns, "extracted_at")


def get_sales_change_log(store: TableStore) -> ChangeLog:
    """Return the store's sales change log, in which a merge replaces all rows for a VIN."""
    schema = StructType.fromDDL(f"{SALES.structured_schema}, {_LINEAGE_SCHEMA}")
    return ChangeLog(store, CURRENT_SALES, schema, ["vin"])


def initialize_sales(store: TableStore, data_dir: str) -> None:
    """Initialize the stored sales table from the current extract, unless it already exists."""
    if store.next_batch(CURRENT_SALES) == 0:
        get_sales_change_log(store).snapshot(read_sales(store.spark, data_dir))


def merge_sales(store: TableStore, feed: DataFrame) -> None:
    """Replace each vehicle's older stored rows with its latest extract in the feed.

    Incoming rows are compared with previously merged rows, so the merge is idempotent and a feed
    can be applied in batches, in any order, even if a vehicle spans batches. Only changed vehicles
    are written. Rows that are invalid, undated or lack a VIN are quarantined in `REJECTED_SALES`.
    """
    routed_df = feeds.route_sales(feed).withColumn("content_digest", digest("content"))
    routed_df = feeds.reroute(routed_df, isnull("extracted_at"), feeds.UNDATED)
    routed_df = feeds.materialize_batch(
        feeds.reroute(routed_df, col("vin") == "", BLANK_VIN)
    )
    feeds.add_to_quarantine(store, REJECTED_SALES, routed_df)

    change_log = get_sales_change_log(store)
    incoming_df = feeds.filter_valid(routed_df).select(
        *change_log.schema.names, lit(True).alias("is_new")
    )
    existing_df = change_log.current(keys=incoming_df).filter(isnotnull("extracted_at"))
    candidates_df = incoming_df.union(existing_df.withColumn("is_new", lit(False)))
    latest_timestamps = candidates_df.groupBy("vin").agg(
        F.max("extracted_at").alias("extracted_at")
    )
    latest_df = materialize(
        lookup(candidates_df, latest_timestamps, ["vin", "extracted_at"], "semi")
        .groupBy(change_log.schema.names)
        .agg(bool_and("is_new").alias("is_new"))
    )
    new_df = latest_df.filter("is_new")
    retained_df = latest_df.filter("NOT is_new")
    change_log.record(
        new_df.union(
            lookup(retained_df, new_df.select("vin").distinct(), ["vin"], "semi")
        )
    )
