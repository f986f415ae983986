"""Incrementally restate the stored profit table after cost revisions.

Sales are range-partitioned by VIN once and stored, and file `n` of the profit table holds range `n`.
An update recomputes only the ranges containing a revised code, and sorts only within each range.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, zeroifnull
from pyspark.sql.types import StructType

from optionledger.functions import numbers
from optionledger.operators import layers
from optionledger.operators.costing import (
    COST_KEYS,
    SALES_KEYS,
    CostRule,
    find_affected_sales,
)
from optionledger.operators.joins import lookup
from optionledger.plans.changes.costs import REVISABLE_COSTS_SCHEMA, get_newer_revisions
from optionledger.plans.extracts import read_costs, read_revisions
from optionledger.plans.profit.table import PROFIT_TABLE, repartition_by_vin_range
from optionledger.sources.catalog import COSTS, SALES
from optionledger.sources.claim import claimed
from optionledger.sources.inputs import read_table, table_path
from optionledger.sources.landing import describe_files
from optionledger.sources.scratch import materialize
from optionledger.sources.store import TableStore

RESTATEMENT_REPORT = "profit_restatement"
# Snapshots of the sales and costs that the profit table was computed from.
RESTATED_SALES = "profit_restatement_sales"
RESTATED_COSTS = "profit_restatement_costs"

_RANGE = "vin_range"
_UNFINISHED = "unfinished"


def profit_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the cost feed to the stored profit table, and return a report of the changes.

    Tables are stamped with a fingerprint of the extract files. They are rebuilt first if they are
    missing, were built from other files or by another job, or were only partially updated. If there
    are no new revisions, nothing is written and the report from the last update is returned.
    """
    store = TableStore(spark, output_dir)
    extract_files = describe_files(
        spark, *(table_path(data_dir, s.name) for s in (SALES, COSTS))
    )
    stamp = f"extracts{extract_files.fingerprint}"
    with claimed(store.root):
        tables = (RESTATED_SALES, RESTATED_COSTS, PROFIT_TABLE, RESTATEMENT_REPORT)
        stamps_match = all(store.stamp(table) == stamp for table in tables)
        if not stamps_match:
            _build_initial_tables(store, data_dir, stamp)
        revisions = read_revisions(spark, data_dir)
        changes = materialize(
            get_newer_revisions(store.read(RESTATED_COSTS), revisions)
        )
        if not stamps_match or not changes.isEmpty():
            _apply_cost_changes(store, changes, stamp)
    return store.read(RESTATEMENT_REPORT)


def _build_initial_tables(store: TableStore, data_dir: str, stamp: str) -> None:
    """Snapshot the extracts and build the profit table from the unrevised costs."""
    store.restamp(PROFIT_TABLE, _UNFINISHED)
    costs = read_costs(store.spark, data_dir).to(
        StructType.fromDDL(REVISABLE_COSTS_SCHEMA)
    )
    costs = store.replace(RESTATED_COSTS, costs, stamp=stamp)
    sales = layers.structured(
        repartition_by_vin_range(read_table(store.spark, data_dir, SALES.name)), SALES
    )
    # Sales with the same key differ mostly by VIN, so sorting by key improves shuffle compression.
    sales = sales.withColumn(_RANGE, spark_partition_id()).sortWithinPartitions(
        _RANGE, *SALES_KEYS
    )
    sales = store.replace(RESTATED_SALES, sales, [_RANGE], stamp)
    store.replace(
        PROFIT_TABLE,
        _compute_profit_rows(sales, _collect_vin_ranges(sales), _rule(costs)),
        stamp=_UNFINISHED,
    )


def _apply_cost_changes(store: TableStore, changes: DataFrame, stamp: str) -> None:
    """Apply the changed cost rows, restoring the profit table's stamp only after all writes."""
    sales = store.read(RESTATED_SALES, f"{SALES.structured_schema}, {_RANGE} int")
    costs = store.read(RESTATED_COSTS)
    unchanged_costs = lookup(costs, changes.select(*COST_KEYS), COST_KEYS, "anti")
    updated_costs = materialize(unchanged_costs.union(changes))
    old_rule = _rule(costs)
    new_rule = _rule(updated_costs)
    affected_sales = find_affected_sales(changes, sales)

    store.restamp(PROFIT_TABLE, _UNFINISHED)
    store.replace(
        RESTATEMENT_REPORT,
        _diff_profits(affected_sales, old_rule, new_rule),
        stamp=stamp,
    )
    range_ids = _collect_vin_ranges(affected_sales)
    store.replace_parts(
        PROFIT_TABLE, _compute_profit_rows(sales, range_ids, new_rule), range_ids
    )
    store.replace(RESTATED_COSTS, updated_costs, stamp=stamp)
    store.restamp(PROFIT_TABLE, stamp)


def _rule(costs: DataFrame) -> CostRule:
    return CostRule.of(costs.select(COSTS.columns))


def _collect_vin_ranges(sales: DataFrame) -> list[int]:
    return [range_id for (range_id,) in sales.select(_RANGE).distinct().collect()]


def _compute_profit_rows(
    sales: DataFrame, range_ids: list[int], rule: CostRule
) -> DataFrame:
    """Compute profit rows for the given ranges, with range `n` in partition `n`, sorted by VIN."""
    selected_sales = sales.filter(col(_RANGE).isin(range_ids))
    profit_df = rule.apply_in_partitions(
        selected_sales, _RANGE, max(range_ids, default=0) + 1
    )
    return profit_df.sortWithinPartitions("vin").drop(_RANGE)


def _diff_profits(
    sales: DataFrame, old_rule: CostRule, new_rule: CostRule
) -> DataFrame:
    """Return the sales keys whose row count or profit differs between the two rules."""

    def compute_totals(rule: CostRule, suffix: str) -> DataFrame:
        measures = col("row_count").alias(f"rows_{suffix}"), col("profit").alias(
            f"profit_{suffix}"
        )
        return rule.totals_per_pair(sales).select(*SALES_KEYS, *measures)

    profit_change = numbers.minus(
        numbers.or_zero("profit_after"), numbers.or_zero("profit_before")
    )
    return (
        compute_totals(old_rule, "before")
        .unionByName(compute_totals(new_rule, "after"), allowMissingColumns=True)
        .groupBy(*SALES_KEYS)
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ("rows_before", "rows_after")
            ],
            *[F.sum(name).alias(name) for name in ("profit_before", "profit_after")],
        )
        .filter(
            "rows_before != rows_after OR profit_before IS DISTINCT FROM profit_after"
        )
        .withColumn("profit_change", profit_change)
    )
