"""Quarantine invalid sales records instead of failing the job, and replay them later."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, get, lit, when

from optionledger.functions import documents, text
from optionledger.operators import feeds, layers
from optionledger.sources.catalog import SALES, UNREADABLE_NUMBER_REASON, Field
from optionledger.sources.inputs import read_table
from optionledger.sources.scratch import materialize
from optionledger.sources.store import TableStore

FEED_STRUCTURED = f"{SALES.feed_table}_structured"
FEED_ERROR = f"{SALES.feed_table}_error"
RECOVERED = f"{SALES.name}_recovered"
STILL_REJECTED = f"{SALES.name}_still_rejected"


def feed_structured_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the sales feed into structured and error tables without failing on invalid values.

    Returns the union of both tables, with each row's `route`.
    """
    store = TableStore(spark, output_dir)
    routed = feeds.materialize_batch(
        feeds.route_sales(read_table(spark, data_dir, SALES.feed_table))
    )
    valid = store.replace(FEED_STRUCTURED, feeds.filter_valid(routed).drop("content"))
    rejected = store.replace(FEED_ERROR, feeds.quarantined(routed))
    return feeds.union_valid_and_rejected(valid, rejected).select(
        *feeds.ENVELOPE_COLUMNS, "route", *SALES.columns
    )


def error_rows_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover sales that were rejected only because of a malformed header name.

    If an expected key is missing, keys are matched ignoring case and leading or trailing spaces
    and byte-order marks. Writes the recovered and still-rejected rows, and returns the former.
    """
    store = TableStore(spark, output_dir)
    rejected = layers.filter_error_rows(
        read_table(spark, data_dir, SALES.raw_table), SALES
    )
    reparsed = layers.with_document(rejected).withColumns(
        {
            field.column: _read_leniently(col(layers.DOCUMENT), field)
            for field in SALES.fields
        }
    )
    routed = materialize(layers.route_records(reparsed.drop(layers.DOCUMENT), SALES))

    route = col("route")
    reason = when(route == layers.MISSING_FIELD, SALES.missing_reason)
    store.replace(
        STILL_REJECTED,
        layers.to_error_rows(
            routed.filter(route != layers.VALID),
            reason.otherwise(UNREADABLE_NUMBER_REASON),
        ),
    )
    return store.replace(RECOVERED, feeds.filter_valid(routed))


def _read_leniently(document: Column, field: Field) -> Column:
    expected_key = lit(field.header)

    def matches_header(key: Column) -> Column:
        trimmed_key = btrim(key, lit(" " + text.BYTE_ORDER_MARK))
        return text.ascii_upper(trimmed_key) == text.ascii_upper(expected_key)

    fallback_key = get(F.filter(documents.keys(document), matches_header), 0)
    key = when(documents.has_key(document, expected_key), expected_key).otherwise(
        fallback_key
    )
    return documents.scalar(document, key)
