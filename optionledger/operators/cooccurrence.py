"""Exact co-occurrence counts for item pairs across baskets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from optionledger.operators.joins import lookup, repartition_by_keys
from optionledger.sources.scratch import materialize

BLOCK_ITEMS = 256


def count_pairs(
    df: DataFrame,
    basket: str,
    item: str,
    at_least: int = 1,
    block_size: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return item pairs `a` < `b` whose co-occurrence count, `baskets`, is `at_least` or more.

    `baskets_a` and `baskets_b` are the basket counts of each item. `df` must have one row per
    basket and item, and is scanned more than once.

    Counts are exact, but huge baskets neither go to a single task nor need full pair enumeration:

    * Items below the minimum support cannot appear in the result and are pruned first.
    * A qualifying pair also occurs outside the `at_least` - 1 largest baskets of either item (the
      prefix filter of set-similarity joins). If those baskets exceed `block_size`, the item is
      excluded from them during candidate generation, and they are only used to verify candidates.
    * The remaining items of large baskets are split into blocks of about `block_size`.
    """
    basket_items = df.select(col(basket).alias("basket"), col(item).alias("item"))
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= at_least)
    )
    # Integer pairs are cheaper to generate and count than string pairs.
    items = materialize(
        frequent_items.withColumn("number", monotonically_increasing_id())
    )
    encoded_df = lookup(basket_items, items, ["item"], "inner")
    basket_items = encoded_df.select("basket", col("number").alias("item"))
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(col("size") > block_size))

    if large_baskets.isEmpty():
        pairs = (
            _pairs_within_blocks(_collect_items(basket_items, "basket"))
            .groupBy("a", "b")
            .count()
        )
    else:
        pairs = _count_with_large_baskets(
            basket_items, large_baskets, at_least, block_size
        )

    pairs = pairs.filter(col("count") >= at_least).toDF("a", "b", "baskets")
    for side in "ab":
        item_lookup = items.select("number", struct("item", "count")).toDF(
            side, f"named_{side}"
        )
        pairs = lookup(pairs, item_lookup, [side])
    a = least("named_a", "named_b")
    b = greatest("named_a", "named_b")
    pairs = pairs.select(a["item"], b["item"], "baskets", a["count"], b["count"])
    return pairs.toDF("a", "b", "baskets", "baskets_a", "baskets_b")


def _count_with_large_baskets(
    basket_items: DataFrame, large_baskets: DataFrame, at_least: int, block_size: int
) -> DataFrame:
    large_basket_items = materialize(
        lookup(basket_items, large_baskets, ["basket"], "inner")
    )
    size_desc_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    excluded_df = materialize(
        large_basket_items.withColumn("rank", row_number().over(size_desc_window))
        .filter(col("rank") < at_least)
        .select("basket", "item")
    )
    block = pmod(xxhash64("item"), ceil(col("size") / block_size))
    remaining_df = lookup(
        large_basket_items, excluded_df, ["basket", "item"], "anti"
    ).withColumn("block", block)
    blocks = materialize(_collect_items(remaining_df, "basket", "block"))
    pair_counts = (
        _pairs_within_blocks(
            _collect_items(
                lookup(basket_items, large_baskets, ["basket"], "anti"), "basket"
            )
        )
        .union(_pairs_within_blocks(blocks))
        .union(_pairs_across_blocks(blocks))
        .groupBy("a", "b")
        .count()
    )

    skipped_baskets = materialize(
        excluded_df.groupBy("item").agg(collect_list("basket").alias("baskets"))
    )
    for side in "ab":
        pair_counts = lookup(
            pair_counts, skipped_baskets.toDF(side, f"skipped_{side}"), [side]
        )
    baskets_to_verify = array_union(
        coalesce("skipped_a", array()), coalesce("skipped_b", array())
    )
    candidates = materialize(
        pair_counts.select("a", "b", "count", baskets_to_verify.alias("to_ask")).filter(
            col("count") + size("to_ask") >= at_least
        )
    )
    verified_df = candidates.select("a", "b", explode("to_ask").alias("basket"))
    for side in "ab":
        side_items = large_basket_items.withColumnRenamed("item", side)
        verified_df = lookup(verified_df, side_items, ["basket", side], "semi")
    return (
        candidates.select("a", "b", "count")
        .union(verified_df.select("a", "b", lit(1)))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("count"))
    )


def _collect_items(basket_items: DataFrame, *keys: str) -> DataFrame:
    """Collect each group's `items` into a sorted array. The caller must bound the group size."""
    items = sort_array(collect_list("item")).alias("items")
    return repartition_by_keys(basket_items, *keys).groupBy(*keys).agg(items)


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    subsequent_items = F.slice("items", col("index") + 2, size("items"))
    exploded_df = blocks.select("items", posexplode("items").alias("index", "a"))
    return exploded_df.select("a", explode(subsequent_items).alias("b"))


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Pair items with those in their basket's earlier blocks, spreading block pairs across tasks."""
    replicated_blocks = blocks.filter(col("block") > 0).select(
        "basket",
        col("block").alias("home"),
        col("items").alias("visitors"),
        explode(sequence(lit(0), col("block") - 1)).alias("block"),
    )
    block_pairs = lookup(replicated_blocks, blocks, ["basket", "block"], "inner")
    return (
        repartition_by_keys(block_pairs, "basket", "home", "block")
        .select("items", explode("visitors").alias("one"))
        .select("one", explode("items").alias("other"))
        .select(least("one", "other").alias("a"), greatest("one", "other").alias("b"))
    )
