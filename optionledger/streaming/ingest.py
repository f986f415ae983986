"""Streaming ingestion of files into the raw layer and feed rows into structured and error tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from optionledger.functions.text import digest
from optionledger.functions.times import period_number, utc_date
from optionledger.operators import feeds, records
from optionledger.sources.catalog import SALES
from optionledger.sources.inputs import LANDING_FILES
from optionledger.streaming.history import HistoryTable
from optionledger.streaming.runner import TriggerConfig, StreamRun

RAW_RECORDS_TABLE = "streamed_raw_records"
STRUCTURED_SALES_TABLE = "streamed_sales_structured"
REJECTED_SALES_TABLE = "streamed_sales_error"
UNIQUE_RECORDS_TABLE = "streamed_sales_unique"
QUARANTINE_TABLE = "streamed_sales_set_aside"

# Records that land more than this many hours after extraction are quarantined.
REDELIVERY_HOURS = 14 * 24


def stream_files_to_raw(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append the records of each CSV file to the raw layer as it lands, partitioned by source."""
    run = StreamRun(spark, data_dir, output_dir, pace, RAW_RECORDS_TABLE)
    raw_df = records.landing_files_to_raw(run.read(LANDING_FILES))
    return records.write_partitioned_by_source(raw_df, run.write_files)


def stream_route_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Route each sales feed row to a structured or error table; bad values never fail the stream.

    Returns the row count and revenue across both tables, grouped by landing date and route.
    """
    run = StreamRun(spark, data_dir, output_dir, pace, STRUCTURED_SALES_TABLE)
    valid_df, rejected_df = run.append_to_tables(
        feeds.route_sales(run.read(SALES.feed_table)),
        {
            STRUCTURED_SALES_TABLE: lambda df: feeds.filter_valid(df).drop("content"),
            REJECTED_SALES_TABLE: feeds.quarantined,
        },
    )
    return (
        feeds.union_valid_and_rejected(valid_df, rejected_df)
        .groupBy(utc_date("landed_at").alias("landed_on"), "route")
        .agg(count("*").alias("row_count"), F.sum("sales_price").alias("revenue"))
    )


def stream_drop_redelivered(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate the sales feed so that redelivered records are written only once.

    Rows that lack a timestamp or land over 14 days after extraction are quarantined. Each batch is
    compared only with records that share its extraction dates, regardless of when they arrived.
    """
    run = StreamRun(spark, data_dir, output_dir, pace, UNIQUE_RECORDS_TABLE)
    feed_df = run.read(SALES.feed_table)
    is_on_time = feeds.landed_within(REDELIVERY_HOURS)

    def select_on_time_records(df: DataFrame) -> DataFrame:
        day = period_number("extracted_at", 24).alias("day")
        return df.filter(is_on_time).select(
            *feeds.RECORD_COLUMNS, digest("content").alias("digest"), day
        )

    dedup_keys = ["row_id", "extracted_at", "digest"]
    history = HistoryTable(
        run.store,
        UNIQUE_RECORDS_TABLE,
        select_on_time_records(feed_df).schema,
        "day",
        dedup_keys,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run.store.append(QUARANTINE_TABLE, batch_df.filter(~is_on_time), batch_id)
        history.add(select_on_time_records(batch_df), batch_id)

    run.for_each_batch(feed_df, write_batch)
    return history.read().select(*feeds.RECORD_COLUMNS)
