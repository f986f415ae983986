"""Point-in-time profit, using the costs in effect when each sale was extracted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from optionledger.functions import numbers
from optionledger.operators import costing, feeds
from optionledger.operators.costing import SALES_KEYS
from optionledger.operators.joins import lookup
from optionledger.operators.ordering import SlicedWindow
from optionledger.plans.extracts import read_cost_rule, read_revisions
from optionledger.sources.catalog import SALES
from optionledger.sources.inputs import read_table
from optionledger.sources.scratch import materialize

_AS_OF_KEYS = (*SALES_KEYS, "extracted_at")


def profit_at_extract_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit for each distinct feed sale using the cost revision as of its extract time.

    Sales with no such revision fall back to the cost list and have a null `revised_at`.
    """
    records = (
        read_table(spark, data_dir, SALES.feed_table)
        .select(*feeds.RECORD_COLUMNS)
        .distinct()
    )
    sales = materialize(
        feeds.filter_valid(feeds.route_sales(records)).select(
            "row_id", "extracted_at", *SALES.columns
        )
    )
    as_of_costs = _join_revisions_as_of(sales, read_revisions(spark, data_dir))
    cost = numbers.or_zero(when(costing.has_positive_price(), col("material_cost")))
    revised_df = (
        lookup(sales, as_of_costs, _AS_OF_KEYS, "inner")
        .select(*sales.columns, cost.alias("production_costs"), "revised_at")
        .withColumn("profit", numbers.minus("sales_price", "production_costs"))
    )
    unrevised_df = read_cost_rule(spark, data_dir).apply(
        lookup(sales, as_of_costs, _AS_OF_KEYS, "anti")
    )
    return unrevised_df.unionByName(revised_df, allowMissingColumns=True)


def _join_revisions_as_of(sales: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the effective `material_cost` and `revised_at` per revised key and sale extract time.

    This as-of join uses one ordered window per key, so each sale matches at most one revision.
    """
    revision = struct("material_cost", col("extracted_at").alias("revised_at"))
    revisions = costing.rename_to_sales_keys(
        feeds.deduplicate_revisions(revisions)
    ).select(*_AS_OF_KEYS, lit(False).alias("is_sale"), revision.alias("revision"))
    sale_events = (
        sales.select(*_AS_OF_KEYS, lit(True).alias("is_sale")).dropna().distinct()
    )

    # Revisions sort before sales with the same timestamp.
    window = SlicedWindow(SALES_KEYS, ["extracted_at", "is_sale"])
    events = window.slice(revisions.unionByName(sale_events, allowMissingColumns=True))
    return (
        window.with_previous(events, "in_force", col("revision"))
        .filter(col("is_sale") & isnotnull("in_force"))
        .select(*_AS_OF_KEYS, "in_force.*")
    )
