"""Frequent itemset mining by pattern growth, using DataFrame aggregations to count support.

Spark's FP-growth builds one in-memory tree from all baskets containing an item, and that tree grows
with the data. This module runs the same search on projected transactions stored as rows. Each row
counts the `baskets` that share a frequent itemset `prefix` and the candidate extensions in `rest`.
Rows never need to be colocated by item or prefix, so very common itemsets do not cause task skew.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    getbit,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from optionledger.operators.joins import lookup, repartition_by_keys
from optionledger.sources.scratch import materialize

# A prefix with up to this many frequent extensions is enumerated directly, in at most 3^8 rows.
MAX_ENUMERATED_EXTENSIONS = 8


def frequent_itemsets(
    df: DataFrame,
    basket: str,
    item: str,
    at_least: int,
    max_enumerated: int = MAX_ENUMERATED_EXTENSIONS,
) -> DataFrame:
    """Return all sets of two or more `items` with a support count (`baskets`) >= `at_least`.

    `df` has one row per basket and item, and is scanned twice. Only frequent items are collected,
    so if `at_least` is a fixed fraction of all baskets, basket length does not grow with the data.
    """
    projected_df = materialize(_build_initial_prefixes(df, basket, item, at_least))
    results = []
    while not results or not projected_df.isEmpty():
        branches = _branches(projected_df)
        exploded_df = branches.withColumn("item", explode("rest"))
        extensions = materialize(
            _aggregate_support(exploded_df, "prefix", "item", at_least=at_least)
        )
        results.append(
            extensions.select(array_append("prefix", col("item")), "baskets")
        )

        projected_df = materialize(_prune_extensions(branches, extensions))
        results.append(
            _aggregate_support(
                _enumerate_supersets(
                    projected_df.filter(col("choices") <= max_enumerated)
                ),
                "items",
            )
        )
        projected_df = projected_df.filter(col("choices") > max_enumerated)
    itemsets = reduce(DataFrame.union, results).toDF("items", "baskets")
    return itemsets.filter(col("baskets") >= at_least)


def _build_initial_prefixes(
    df: DataFrame, basket: str, item: str, at_least: int
) -> DataFrame:
    """Build one row per basket, sorting rare items first so common ones have few extensions."""
    frequent_items = df.groupBy(item).count().filter(col("count") >= at_least)
    items_by_support = sort_array(collect_list(struct("count", item)))[item]
    return (
        repartition_by_keys(lookup(df, frequent_items, [item], "inner"), basket)
        .groupBy(basket)
        .agg(items_by_support.alias("rest"))
        .select(F.slice("rest", 1, 0).alias("prefix"), "rest", lit(1).alias("baskets"))
    )


def _branches(projected_df: DataFrame) -> DataFrame:
    """Extend the prefix with each item of `rest`, keeping only the subsequent items in `rest`."""
    return projected_df.select("*", posexplode("rest").alias("index", "item")).select(
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
        "baskets",
    )


def _prune_extensions(branches: DataFrame, extensions: DataFrame) -> DataFrame:
    """Prune `rest` to the prefix's frequent extensions, and add their count as `choices`."""
    allowed_df = extensions.groupBy("prefix").agg(collect_list("item").alias("allowed"))
    pruned_df = lookup(
        branches, allowed_df.filter(size("allowed") > 1), ["prefix"], "inner"
    ).withColumns(
        {"rest": array_intersect("rest", "allowed"), "choices": size("allowed")}
    )
    return _aggregate_support(
        pruned_df.filter(size("rest") > 1), "prefix", "rest", "choices"
    )


def _enumerate_supersets(projected_df: DataFrame) -> DataFrame:
    """Combine the prefix with every subset of `rest` that has two or more items."""
    masks = sequence(lit(1), F.pow(2, size("rest")).cast("int") - 1)
    subset = F.filter("rest", lambda _, index: getbit("mask", index) == 1)
    return (
        projected_df.withColumn("mask", explode(masks))
        .filter(bit_count("mask") > 1)
        .select(concat("prefix", subset).alias("items"), "baskets")
    )


def _aggregate_support(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    support_df = df.groupBy(*keys).agg(F.sum("baskets").alias("baskets"))
    return support_df.filter(col("baskets") >= at_least)
