"""Streaming aggregations for monitoring the sales feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window

from optionledger.functions import numbers
from optionledger.functions.times import utc_date
from optionledger.operators import feeds, layers
from optionledger.sources.catalog import SALES
from optionledger.streaming.runner import TriggerConfig, StreamRun

DAILY_REVENUE_TABLE = "streamed_daily_revenue"
ERROR_RATES_TABLE = "streamed_error_rates"

# Sales that land more than this many hours after extraction are reported separately as late.
ALLOWED_LATENESS_HOURS = 48
# Alert when a window has at least this many rows and more than this percentage is rejected.
ALERT_MIN_ROWS, ALERT_PERCENT = 20, 10


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Aggregate sales and revenue by extraction date and model, reporting late sales separately."""
    run = StreamRun(spark, data_dir, output_dir, pace, DAILY_REVENUE_TABLE)
    is_on_time = feeds.landed_within(ALLOWED_LATENESS_HOURS)

    def sum_revenue_if(condition: Column) -> Column:
        return numbers.or_zero(F.sum(when(condition, col("sales_price"))))

    totals_df = (
        feeds.filter_valid(
            feeds.route_sales(run.read(SALES.feed_table).dropna(subset="extracted_at"))
        )
        .groupBy(utc_date("extracted_at").alias("extracted_on"), "model_text")
        .agg(
            count_if(is_on_time).alias("sale_count"),
            sum_revenue_if(is_on_time).alias("revenue"),
            count_if(~is_on_time).alias("late_sales"),
            sum_revenue_if(~is_on_time).alias("late_revenue"),
        )
    )
    return run.keep_up_to_date(totals_df, ["extracted_on", "model_text"])


def stream_error_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track the rate of rejected feed rows over 24-hour windows that slide every six hours.

    `alert` flags windows whose error rate indicates a broken upstream export.
    """
    run = StreamRun(spark, data_dir, output_dir, pace, ERROR_RATES_TABLE)
    row_count = col("row_count")
    rejected_count = col("missing_rows") + col("unreadable_rows")
    error_rates_df = (
        feeds.route_sales(run.read(SALES.feed_table))
        .groupBy(window("landed_at", "24 hours", "6 hours"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("route") == layers.MISSING_FIELD).alias("missing_rows"),
            count_if(col("route") == layers.UNREADABLE_NUMBER).alias("unreadable_rows"),
        )
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            row_count,
            "missing_rows",
            "unreadable_rows",
            (rejected_count / row_count).alias("error_rate"),
            (
                (row_count >= ALERT_MIN_ROWS)
                & (rejected_count * 100 > row_count * ALERT_PERCENT)
            ).alias("alert"),
        )
    )
    return run.keep_up_to_date(error_rates_df, ["window_start"])
