"""Cost list change tracking: extract diffs, revision upserts and history intervals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from optionledger.functions import numbers
from optionledger.operators import feeds, layers
from optionledger.operators.costing import COST_KEYS
from optionledger.operators.ordering import SlicedWindow
from optionledger.plans.extracts import read_costs, read_revisions
from optionledger.sources.catalog import COSTS
from optionledger.sources.changelog import ChangeLog
from optionledger.sources.claim import claimed
from optionledger.sources.inputs import read_table
from optionledger.sources.scratch import materialize
from optionledger.sources.store import TableStore

CURRENT_COSTS = f"{COSTS.name}_current"
REJECTED_REVISIONS = f"{CURRENT_COSTS}_error"
COST_HISTORY = f"{COSTS.name}_history"

# Cost columns plus revision lineage columns, which are null for rows loaded from the extract.
REVISABLE_COSTS_SCHEMA = (
    f"{COSTS.structured_schema}, revised_at timestamp, row_id bigint"
)


def cost_extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost keys `added`, `removed` or `changed` between the raw layer and the current list.

    A key has changed if its set of costs differs. The reported costs are the maximum of each set.
    """
    texts = layers.unpack(read_table(spark, data_dir, COSTS.raw_table), COSTS)
    old_df = layers.structured(texts, COSTS, check_all=True).withColumn(
        "is_new", lit(False)
    )
    new_df = read_costs(spark, data_dir, check_all=True).withColumn("is_new", lit(True))
    in_old = col("in_old")
    in_new = col("in_new")
    cost = col("material_cost")
    change_type = (
        when(~bool_or(in_old), "added")
        .when(~bool_or(in_new), "removed")
        .when(bool_or(cost.isNotNull() & (in_old != in_new)), "changed")
    )
    return (
        old_df.unionByName(new_df)
        .dropna(subset=COST_KEYS)
        .groupBy(*COST_KEYS, cost)
        .agg(bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new"))
        .groupBy(*COST_KEYS)
        .agg(
            change_type.alias("change"),
            F.max(when(in_old, cost)).alias("old_cost"),
            F.max(when(in_new, cost)).alias("new_cost"),
        )
        .dropna(subset="change")
        .withColumn("difference", numbers.minus("new_cost", "old_cost"))
    )


def cost_revision_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the cost feed into the stored cost list, initialized from the current extract.

    `revised_at` is null for rows that still come from that extract.
    """
    store = TableStore(spark, output_dir)
    with claimed(store.root):
        initialize_costs(store, data_dir)
        upsert_costs(store, read_table(spark, data_dir, COSTS.feed_table))
    return get_costs_change_log(store).current().select(*COSTS.columns, "revised_at")


def get_costs_change_log(store: TableStore) -> ChangeLog:
    """Return the store's cost change log, in which an upsert replaces all rows for a key."""
    return ChangeLog(
        store, CURRENT_COSTS, StructType.fromDDL(REVISABLE_COSTS_SCHEMA), COST_KEYS
    )


def initialize_costs(store: TableStore, data_dir: str) -> None:
    """Initialize the stored cost list from the current extract, unless it already exists."""
    if store.next_batch(CURRENT_COSTS) == 0:
        get_costs_change_log(store).record(read_costs(store.spark, data_dir))


def upsert_costs(store: TableStore, feed: DataFrame) -> None:
    """Replace all stored rows for each cost key with its latest revision.

    Only changed keys are written. Invalid feed rows are quarantined in `REJECTED_REVISIONS`.
    """
    routed_df = feeds.materialize_batch(feeds.route_revisions(feed))
    feeds.add_to_quarantine(store, REJECTED_REVISIONS, routed_df)
    change_log = get_costs_change_log(store)
    revisions = feeds.filter_valid(routed_df)
    change_log.record(
        get_newer_revisions(change_log.current(keys=revisions), revisions)
    )


def get_newer_revisions(stored_df: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest revision per key, unless `stored_df` already has it or a newer one.

    This makes upserts idempotent and lets a feed be applied in batches, in any order.
    `stored_df` follows `REVISABLE_COSTS_SCHEMA`.
    """
    existing_df = stored_df.filter(isnotnull("revised_at")).withColumn(
        "is_stored", lit(True)
    )
    incoming_df = revisions.withColumns(
        {"revised_at": col("extracted_at"), "is_stored": lit(False)}
    )
    precedence = struct(
        "revised_at", "row_id", "material_cost", "option_desc", "is_stored"
    )
    return (
        existing_df.union(incoming_df.select(existing_df.columns))
        .groupBy(*COST_KEYS)
        .agg(F.max(precedence).alias("latest"))
        .select(*COST_KEYS, "latest.*")
        .filter(~col("is_stored"))
        .select(stored_df.columns)
    )


def cost_history_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each key's cost history as contiguous validity intervals (SCD Type 2).

    Revisions are ordered by extract time rather than arrival time. A revision with an unchanged
    cost extends the current interval. `valid_to` is exclusive, and null for the last interval.
    """
    intervals = build_cost_intervals(read_revisions(spark, data_dir))
    return TableStore(spark, output_dir).replace(COST_HISTORY, intervals)


def build_cost_intervals(revisions: DataFrame) -> DataFrame:
    """Build the `cost_history_intervals` rows for the given revisions."""
    window = SlicedWindow(COST_KEYS, ["extracted_at"])
    revisions = window.slice(feeds.deduplicate_revisions(revisions))
    cost = col("material_cost")
    extracted_at = col("extracted_at")
    cost_changed = ~cost.eqNullSafe(col("previous_cost"))
    revisions = materialize(window.with_previous(revisions, "previous_cost", cost))
    revisions = window.with_previous(
        revisions, "previous_start", when(cost_changed, extracted_at)
    )

    def build_entry(
        valid_from: Column, valid_to: Column, material_cost: Column
    ) -> Column:
        return struct(
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
            material_cost.alias("material_cost"),
        )

    # Every revision counts towards its own interval; a cost change also closes the previous one.
    previous_start = col("previous_start")
    null = lit(None)
    entries = array(
        build_entry(
            when(cost_changed, extracted_at).otherwise(previous_start), null, cost
        ),
        build_entry(when(cost_changed, previous_start), extracted_at, null),
    )
    return (
        revisions.select(*COST_KEYS, inline(entries))
        .dropna(subset="valid_from")
        .groupBy(*COST_KEYS, "valid_from")
        .agg(
            F.max("valid_to").alias("valid_to"),
            F.max(cost).alias("material_cost"),
            count(cost).alias("revisions"),
        )
    )
