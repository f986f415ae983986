"""Incremental updates of the profit table from resent vehicles and cost revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, lit
from pyspark.sql.types import StructType

from optionledger.functions.numbers import MONEY
from optionledger.operators.costing import CostRule, find_affected_sales
from optionledger.plans.changes.costs import (
    CURRENT_COSTS,
    initialize_costs,
    get_costs_change_log,
    upsert_costs,
)
from optionledger.plans.changes.vehicles import (
    CURRENT_SALES,
    merge_sales,
    initialize_sales,
    get_sales_change_log,
)
from optionledger.plans.profit.table import build_profit_table
from optionledger.sources.catalog import COSTS, SALES
from optionledger.sources.changelog import ChangeLog
from optionledger.sources.claim import claimed
from optionledger.sources.scratch import materialize
from optionledger.sources.store import TableStore
from optionledger.streaming.runner import TriggerConfig, StreamRun

CURRENT_PROFIT_TABLE = "streamed_current_profit"

_SCHEMA = f"{SALES.structured_schema}, production_costs {MONEY}, profit {MONEY}"
# Up to this many changed vehicles are cheap to merge on read, whatever their share of the table.
_VEHICLE_COUNT_THRESHOLD = 1000


def stream_feeds_to_profit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update the profit table from both feeds so it always matches a full rebuild.

    The table is initialized from the extracts. Each batch merges its vehicles into the stored sales
    and upserts its revisions into the stored costs, routing invalid rows to the error tables. Only
    vehicles that changed or have a revised code are then recomputed and rewritten. If most vehicles
    are affected, a full snapshot is written instead to avoid merging two versions on read.
    `extracted_at` is null for sales that still come from the initial extract.
    """
    run = StreamRun(spark, data_dir, output_dir, pace, CURRENT_PROFIT_TABLE)
    sales_df, costs_df = (
        run.read(source.feed_table).withColumn("feed", lit(source.name))
        for source in (SALES, COSTS)
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        for source, apply_changes in ((SALES, merge_sales), (COSTS, upsert_costs)):
            feed_df = batch_df.filter(col("feed") == source.name).drop("feed")
            if not feed_df.isEmpty():
                apply_changes(run.store, feed_df)
        _apply_pending_batches(run.store)

    with claimed(run.store.root):
        initialize_sales(run.store, data_dir)
        initialize_costs(run.store, data_dir)
        _apply_pending_batches(run.store)
        run.for_each_batch(sales_df.union(costs_df), write_batch)
    return get_profit_changelog(run.store).current()


def get_profit_changelog(store: TableStore) -> ChangeLog:
    """Return the streamed profit table's change log, where an update replaces all rows of a VIN."""
    schema = StructType.fromDDL(f"{_SCHEMA}, extracted_at timestamp")
    return ChangeLog(store, CURRENT_PROFIT_TABLE, schema, ["vin"])


def _apply_pending_batches(store: TableStore) -> None:
    """Recompute profit for the sales and cost batches not yet applied to the profit table.

    The latest profit batch records the offsets of both inputs, so an interruption loses no updates.
    """
    sales_log = get_sales_change_log(store)
    costs_log = get_costs_change_log(store)
    profit_log = get_profit_changelog(store)
    applied_offsets = profit_log.note()
    latest_offsets = {
        table: store.next_batch(table) for table in (CURRENT_SALES, CURRENT_COSTS)
    }
    if applied_offsets == latest_offsets:
        return
    rule = CostRule.of(materialize(costs_log.current().select(COSTS.columns)))
    sales_df = sales_log.current()
    if applied_offsets is not None:
        updated_sales_df = sales_log.written_since(applied_offsets[CURRENT_SALES])
        cost_affected_df = find_affected_sales(
            costs_log.written_since(applied_offsets[CURRENT_COSTS]), sales_df
        )
        changed_vins_df = materialize(
            updated_sales_df.union(cost_affected_df).select("vin").distinct()
        )
        if not _covers_most_vehicles(changed_vins_df, sales_df):
            profit_log.record(
                rule.apply(sales_log.current(changed_vins_df)), note=latest_offsets
            )
            return
    profit_df = build_profit_table(
        sales_df.select(*SALES.columns, "extracted_at"), rule
    )
    profit_log.snapshot(profit_df, note=latest_offsets)


def _covers_most_vehicles(vins_df: DataFrame, sales_df: DataFrame) -> bool:
    """Return whether the VIN count exceeds the threshold and about half the VINs in `sales_df`."""
    vin_count = vins_df.count()
    if vin_count <= _VEHICLE_COUNT_THRESHOLD:
        return False
    [total_vin_count] = sales_df.agg(approx_count_distinct("vin")).first()
    return 2 * vin_count > total_vin_count
