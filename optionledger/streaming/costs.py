"""Streaming jobs that enrich sales with costs and track cost revisions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    inline,
    isnotnull,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from optionledger.functions import numbers
from optionledger.functions.times import add_hours, period_number
from optionledger.operators import costing, feeds
from optionledger.operators.costing import COST_KEYS, SALES_KEYS
from optionledger.operators.joins import lookup
from optionledger.plans.extracts import read_cost_rule
from optionledger.sources.catalog import COSTS, SALES
from optionledger.sources.changelog import ChangeLog
from optionledger.sources.store import BATCH_COLUMN
from optionledger.streaming.history import HistoryTable
from optionledger.streaming.runner import TriggerConfig, StreamRun

STREAMED_PROFIT_TABLE = "streamed_profit"
LATEST_COSTS_TABLE = "streamed_latest_costs"
REVISED_AFTER_SALE_TABLE = "streamed_revised_after_sale"
WATCHED_SALES_TABLE = "streamed_watched_sales"
WATCHED_REVISIONS_TABLE = "streamed_watched_revisions"

# Join window for revisions after a sale, and the allowed lateness for both feeds.
REVISION_WINDOW_HOURS = 7 * 24

_REVISION_TYPE = (
    f"struct<extracted_at: timestamp, row_id: bigint, material_cost: {numbers.MONEY}>"
)
_LATEST_COSTS_SCHEMA = f"model string, option_code string, current {_REVISION_TYPE}, previous {_REVISION_TYPE}"


def stream_profit_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Compute profit for each valid sale in the feed, using the cost list as of job start."""
    run = StreamRun(spark, data_dir, output_dir, pace, STREAMED_PROFIT_TABLE)
    sales = feeds.filter_valid(feeds.route_sales(run.read(SALES.feed_table)))
    cost_rule = read_cost_rule(spark, data_dir).materialized()
    [profit_rows] = run.append_to_tables(
        sales.select("row_id", "extracted_at", *SALES.columns),
        {
            STREAMED_PROFIT_TABLE: lambda batch_df: cost_rule.narrowed_to(
                batch_df
            ).apply(batch_df)
        },
    )
    return profit_rows


def stream_latest_costs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track current and previous costs per model and option code, regardless of arrival order."""
    run = StreamRun(spark, data_dir, output_dir, pace, LATEST_COSTS_TABLE)
    latest_costs = ChangeLog(
        run.store,
        LATEST_COSTS_TABLE,
        StructType.fromDDL(_LATEST_COSTS_SCHEMA),
        COST_KEYS,
    )
    revisions = feeds.filter_valid(feeds.route_revisions(run.read(COSTS.feed_table)))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing = latest_costs.before(batch_id, keys=batch_df).select(
            *COST_KEYS, inline(array_compact(array("current", "previous")))
        )
        latest_costs.record(
            _get_latest_two_revisions(existing.unionByName(batch_df)), batch_id
        )

    run.for_each_batch(
        revisions.select(*COST_KEYS, "extracted_at", "row_id", "material_cost"),
        upsert_batch,
    )
    return latest_costs.current().select(
        *COST_KEYS,
        "current.material_cost",
        col("current.extracted_at").alias("revised_at"),
        col("previous.material_cost").alias("previous_cost"),
        col("previous.extracted_at").alias("previous_at"),
    )


def stream_costs_after_sale(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join paid sales to cost revisions from the following week, regardless of arrival order.

    Rows in either feed that lack a timestamp or land over a week after extraction are dropped. Both
    sides are stored partitioned by extraction week. Each batch's new rows are joined to the other
    side's stored rows for the same and the adjacent week, so each match is emitted exactly once,
    even after downtime.
    """
    run = StreamRun(spark, data_dir, output_dir, pace, REVISED_AFTER_SALE_TABLE)
    is_on_time = feeds.landed_within(REVISION_WINDOW_HOURS)
    sales = _prepare_sales_for_join(run.read(SALES.feed_table).filter(is_on_time))
    revisions = _prepare_revisions_for_join(
        run.read(COSTS.feed_table).filter(is_on_time)
    )
    sales_history = HistoryTable(run.store, WATCHED_SALES_TABLE, sales.schema, "week")
    revision_history = HistoryTable(
        run.store, WATCHED_REVISIONS_TABLE, revisions.schema, "week"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_sale = isnotnull("sold_at")
        is_new = col(BATCH_COLUMN) == batch_id
        sale_weeks = sales_history.add(
            batch_df.filter(is_sale).select(sales.columns), batch_id
        )
        revision_weeks = revision_history.add(
            batch_df.filter(~is_sale).select(revisions.columns), batch_id
        )
        new_sale_matches = _join_sales_to_revisions(
            sales_history.read(sale_weeks).filter(is_new),
            revision_history.read(sale_weeks | {week + 1 for week in sale_weeks}),
        )
        prior_sale_matches = _join_sales_to_revisions(
            sales_history.read(
                revision_weeks | {week - 1 for week in revision_weeks}
            ).filter(~is_new),
            revision_history.read(revision_weeks).filter(is_new),
        )
        run.store.append(
            REVISED_AFTER_SALE_TABLE,
            new_sale_matches.union(prior_sale_matches),
            batch_id,
        )

    run.for_each_batch(
        sales.unionByName(revisions, allowMissingColumns=True), process_batch
    )
    schema = _join_sales_to_revisions(
        sales_history.read([]), revision_history.read([])
    ).schema
    return run.store.read_batches(REVISED_AFTER_SALE_TABLE, schema).drop(BATCH_COLUMN)


def _get_latest_two_revisions(revisions: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy(*COST_KEYS).orderBy(desc("extracted_at"))

    def get_revision_at_rank(rank: int) -> Column:
        revision = struct("extracted_at", "row_id", "material_cost")
        return F.max(when(col("rank") == rank, revision))

    # Spark pushes the `row_number` limit down to each partition before shuffling by cost key.
    return (
        feeds.deduplicate_revisions(revisions)
        .withColumn("rank", row_number().over(recency_window))
        .filter(col("rank") <= 2)
        .groupBy(*COST_KEYS)
        .agg(
            get_revision_at_rank(1).alias("current"),
            get_revision_at_rank(2).alias("previous"),
        )
    )


def _prepare_sales_for_join(feed: DataFrame) -> DataFrame:
    """Return paid sales with non-null join keys, renamed to match those of the revisions."""
    renames = {
        "row_id": "sale_row_id",
        "extracted_at": "sold_at",
        **dict(zip(SALES_KEYS, COST_KEYS)),
    }
    return (
        feeds.filter_valid(feeds.route_sales(feed))
        .filter(costing.has_positive_price())
        .withColumnsRenamed(renames)
        .select("sale_row_id", "sold_at", "vin", *COST_KEYS, "sales_price")
        .dropna()
        .withColumn("week", period_number("sold_at", REVISION_WINDOW_HOURS))
    )


def _prepare_revisions_for_join(feed: DataFrame) -> DataFrame:
    return (
        feeds.filter_valid(feeds.route_revisions(feed))
        .withColumnsRenamed({"row_id": "revision_row_id", "extracted_at": "revised_at"})
        .select("revision_row_id", "revised_at", *COST_KEYS, "material_cost")
        .withColumn("week", period_number("revised_at", REVISION_WINDOW_HOURS))
    )


def _join_sales_to_revisions(sales: DataFrame, revisions: DataFrame) -> DataFrame:
    """Join each sale to later revisions with the same cost key within the revision window."""
    sold_at = col("sold_at")
    revised_at = col("revised_at")
    exploded_revisions = revisions.withColumn(
        "week", explode(array("week", col("week") - 1))
    )
    return (
        lookup(
            sales, exploded_revisions.drop(BATCH_COLUMN), [*COST_KEYS, "week"], "inner"
        )
        .filter(
            (revised_at > sold_at)
            & (revised_at <= add_hours(sold_at, REVISION_WINDOW_HOURS))
        )
        .select(
            "sale_row_id",
            "revision_row_id",
            sold_at,
            revised_at,
            "vin",
            *COST_KEYS,
            "sales_price",
            "material_cost",
            numbers.minus("sales_price", "material_cost").alias("revised_profit"),
        )
    )
