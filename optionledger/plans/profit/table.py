"""The main output table: production cost and profit for every option sold."""

import json
from base64 import b64encode
from bisect import bisect_right
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    get,
    isnotnull,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from optionledger.functions import numbers, text
from optionledger.operators import costing, layers
from optionledger.operators.codebook import Codebook
from optionledger.operators.costing import SALES_KEYS, CostRule
from optionledger.plans.extracts import read_cost_rule, read_sales
from optionledger.sources.catalog import SALES
from optionledger.sources.claim import claimed
from optionledger.sources.inputs import read_table
from optionledger.sources.store import TableStore

PROFIT_TABLE = "production_cost_and_profit_calc"

# Number of sales that a single task can join and sort in memory.
_SALES_PER_RANGE = 500_000
_SAMPLES_PER_RANGE, _MOST_SAMPLES = 100, 1_000_000


def production_cost_and_profit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the cost rule to every option sold and write the profit table sorted by VIN.

    Cost and profit are per row, regardless of quantity. See `operators.costing` for the rule.
    """
    profits = build_profit_table(
        read_table(spark, data_dir, SALES.name),
        read_cost_rule(spark, data_dir),
        clean=partial(layers.structured, source=SALES),
    )
    store = TableStore(spark, output_dir)
    with claimed(store.root):
        return store.replace(PROFIT_TABLE, profits)


def build_profit_table(
    sales: DataFrame,
    rule: CostRule,
    clean: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Build the profit rows sorted by VIN. Pass `clean` if the sales are not yet structured.

    Spark evaluates the input of a sort twice, the first time to sample it. When costing needs no
    shuffle, the sales are therefore range-partitioned before cleaning and costing. For a large
    cost list, cost rows are shuffled to the ranges that need them, so the sales are shuffled once
    in either case. Frequent options in the sales are dictionary-encoded to offset that extra I/O.
    """
    if rule.is_small:
        return rule.apply(clean(repartition_by_vin_range(sales))).sortWithinPartitions(
            "vin"
        )
    sales = clean(sales)
    row_count = sales.count()
    codebook = Codebook.of(sales, ("options_code", "option_desc"), row_count)
    sales, num_ranges = _assign_vin_ranges(sales, row_count)
    first_range = col("_first")
    last_range = col("_last")
    exploded_sales = sales.withColumn(
        "_range", explode(sequence(first_range, last_range))
    )
    sales = sales.withColumn(
        "_range", first_range + spark_partition_id() % (last_range - first_range + 1)
    )
    profits = rule.apply_in_partitions(
        sales.drop("_first", "_last"), "_range", num_ranges, exploded_sales, codebook
    )
    return profits.drop("_range").sortWithinPartitions("vin")


def sort_by_vin(df: DataFrame) -> DataFrame:
    """Sort by VIN, allowing a skewed VIN to span multiple partitions."""
    return repartition_by_vin_range(df).sortWithinPartitions("vin")


def profit_one_row_per_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one costed row per sale, even if the cost list has duplicates or nulls.

    A pair with multiple cost rows uses their mean instead of duplicating the sale, and a missing
    cost falls back to the next rule, so no cost is null. `extended_profit` is the profit times
    the quantity, which defaults to 1 when null.
    """
    fallback_cost = numbers.percent_of("sales_price", costing.FALLBACK_PERCENT)
    cost = when(
        costing.has_positive_price(), coalesce("pair_cost", "code_cost", fallback_cost)
    )
    rule = (
        when(~costing.has_positive_price(), costing.NOT_POSITIVE)
        .when(isnotnull("pair_cost"), costing.MATCHED)
        .when(isnotnull("code_cost"), costing.CODE_AVERAGE)
        .otherwise(costing.PRICE_SHARE)
    )
    quantity = coalesce("option_quantities", lit(1))
    return (
        read_cost_rule(spark, data_dir)
        .with_mean_costs(read_sales(spark, data_dir))
        .withColumn("production_costs", cost.otherwise(numbers.zero()))
        .withColumn("profit", numbers.minus("sales_price", "production_costs"))
        .withColumns(
            {"rule": rule, "extended_profit": numbers.times("profit", quantity)}
        )
        .drop("pair_cost", "code_cost")
    )


def repartition_by_vin_range(df: DataFrame) -> DataFrame:
    """Range-partition by the cleaned VIN, without sorting within partitions."""
    # Use the input partition ID as a tiebreaker, so even exact duplicates can be split up.
    with_tiebreaker = df.withColumn("_tie", spark_partition_id())
    return with_tiebreaker.repartitionByRange(text.clean(col("vin")), "_tie").drop(
        "_tie"
    )


def _assign_vin_ranges(sales: DataFrame, row_count: int) -> tuple[DataFrame, int]:
    """Return the sales with their `_first` and `_last` eligible VIN range, and the range count.

    Range boundaries come from a sample. Within a VIN they fall between model/option pairs, so a
    pair spans multiple ranges only if it is heavily repeated on one vehicle.
    """
    shuffle_partitions = int(
        sales.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_ranges = max(shuffle_partitions, row_count // _SALES_PER_RANGE)
    fraction = min(num_ranges * _SAMPLES_PER_RANGE, _MOST_SAMPLES, row_count) / max(
        row_count, 1
    )
    vin = coalesce("vin", lit("")).cast("binary")
    sort_key = struct(vin.alias("vin"), xxhash64(*SALES_KEYS).alias("pair"))
    sample = sorted(
        key for (key,) in sales.sample(fraction, seed=0).select(sort_key).collect()
    )
    num_ranges = max(min(num_ranges, len(sample)), 1)
    bounds = [sample[i * len(sample) // num_ranges] for i in range(1, num_ranges)]
    encoded_bounds = [
        {"vin": b64encode(bound.vin).decode(), "pair": bound.pair} for bound in bounds
    ]
    bounds_array = _json_literal(
        encoded_bounds, "array<struct<vin: binary, pair: bigint>>"
    )
    end_indices = _json_literal(
        [bisect_right(bounds, bound) for bound in bounds], "array<int>"
    )

    # Binary search for the number of boundaries below each sale's sort key.
    row_key = col("_place")
    first_range = col("_first")
    sales = sales.withColumns({"_place": sort_key, "_first": lit(0)})
    for step in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
        is_above_bound = get(bounds_array, first_range + (step - 1)) < row_key
        sales = sales.withColumn(
            "_first", first_range + when(is_above_bound, step).otherwise(0)
        )
    last_range = when(
        get(bounds_array, first_range) == row_key, get(end_indices, first_range)
    ).otherwise(first_range)
    return sales.withColumn("_last", last_range).drop("_place"), num_ranges


def _json_literal(values: list, schema: str) -> Column:
    return from_json(lit(json.dumps(values)), schema)
