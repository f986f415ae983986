"""Checks on upstream deliveries: landing files and feed timeliness."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    forall,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from optionledger.functions.text import BYTE_ORDER_MARK, digest
from optionledger.functions.times import utc_date
from optionledger.operators import feeds, records
from optionledger.sources.catalog import CORE_SOURCES, COSTS, SALES, SOURCES, Source
from optionledger.sources.inputs import LANDING_FILES, read_table

# The typical delay, then the thresholds at which the streaming jobs treat a row as late or drop it.
DELAY_HOURS = (1, 48, 168, 336)


def landing_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the file status (`ready`, `misnamed` or `missing`) for each delivery and source.

    `candidates` counts the files whose name starts with the source name. `complete_at` is when the
    last file of a complete delivery arrived.
    """
    file_name = col("file_name")

    def summarize_arrivals(source: Source) -> Column:
        return struct(
            lit(source.name).alias("source"),
            count_if(file_name.startswith(source.name)).alias("candidates"),
            F.max(when(file_name == source.file_name, col("landed_at"))).alias(
                "landed_at"
            ),
        )

    arrival_times = col("sources.landed_at")
    status = when(isnotnull("landed_at"), "ready").when(
        col("candidates") > 0, "misnamed"
    )
    return (
        read_table(spark, data_dir, LANDING_FILES)
        .groupBy("delivery_id")
        .agg(array(*map(summarize_arrivals, CORE_SOURCES)).alias("sources"))
        .withColumn(
            "complete_at",
            when(forall(arrival_times, isnotnull), array_max(arrival_times)),
        )
        .select("delivery_id", "complete_at", inline("sources"))
        .withColumn("status", status.otherwise("missing"))
        .select(
            "delivery_id", "source", "status", "candidates", "landed_at", "complete_at"
        )
    )


def landing_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's delimiter and header, and count its ragged and multi-line records."""
    files = (
        read_table(spark, data_dir, LANDING_FILES)
        .filter(col("file_name").endswith(records.CSV_SUFFIX))
        .withColumn("has_bom", col("body").startswith(BYTE_ORDER_MARK))
    )
    field_count_diff = array_size("fields") - array_size("header")
    return (
        records.split_files(files, keep_empty=True)
        .withColumn("header", coalesce("header", array()))
        .groupBy("file_id", "file_name", "has_bom", "delimiter", "header")
        .agg(
            count("fields").alias("records"),
            count_if(field_count_diff < 0).alias("short_records"),
            count_if(field_count_diff > 0).alias("long_records"),
            count_if(array_join("fields", "").contains("\n")).alias(
                "multiline_records"
            ),
        )
    )


def landing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the headers observed for each source and how they differ from its expected schema.

    `missing_fields` load as null and `unknown_fields` stay in the raw layer. `rejects_all` warns
    that a required field is missing, so every record in these files goes to the error table.
    """
    expected_schemas = spark.createDataFrame(
        [
            (s.file_name, s.name, s.headers, [f.header for f in s.fields if f.required])
            for s in SOURCES.values()
        ],
        "file_name string, source string, known array<string>, required array<string>",
    )
    files = read_table(spark, data_dir, LANDING_FILES).filter(
        col("file_name").isin([source.file_name for source in SOURCES.values()])
    )
    observed_headers = (
        records.with_header(files)
        .groupBy("file_name", "header")
        .agg(
            count("*").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return observed_headers.join(broadcast(expected_schemas), "file_name").select(
        "source",
        *observed_headers.drop("file_name").columns,
        array_except("known", "header").alias("missing_fields"),
        array_except("header", "known").alias("unknown_fields"),
        (size(array_except("required", "header")) > 0).alias("rejects_all"),
    )


def feed_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-arrival latency and redelivery counts per feed and extract date.

    This shows how long to wait before finalizing a day's figures, and how much data the streaming
    jobs' lateness thresholds exclude. `complete_at` is when the day's last new record landed.
    Records without an extract timestamp are grouped under a null date.
    """

    def read_deliveries(source: Source) -> DataFrame:
        feed = read_table(spark, data_dir, source.feed_table)
        return feed.withColumns(
            {"source": lit(source.feed_table), "content": digest("content")}
        )

    return (
        read_deliveries(SALES)
        .unionByName(read_deliveries(COSTS))
        .groupBy("source", *feeds.RECORD_COLUMNS)
        .agg(F.min("landed_at").alias("landed_at"), count("*").alias("copies"))
        .groupBy("source", utc_date("extracted_at").alias("extracted_on"))
        .agg(
            count("*").alias("records"),
            F.sum(col("copies") - 1).alias("redeliveries"),
            count_if(col("landed_at") < col("extracted_at")).alias("before_extract"),
            *[
                count_if(feeds.landed_within(n)).alias(f"within_{n}_hours")
                for n in DELAY_HOURS
            ],
            F.max("landed_at").alias("complete_at"),
        )
    )
