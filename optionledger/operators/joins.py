"""Joins that stay parallel when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

# Maximum in-memory table size for which jobs request a broadcast.
BROADCAST_BYTES = 128 * 1024 * 1024

_KEY = "_join_key"
# Maximum size of one 64-bit bitmap word when stored as a row in a join's hash table.
_BYTES_PER_WORD = 128


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `rows` to `lookup_df` on `keys` using a left, inner, semi or anti join.

    Spark broadcasts `lookup_df` if its measured size is small enough. Otherwise adaptive query
    execution (AQE) splits skewed partitions across tasks, but only if both sides come directly from
    the join's own shuffle and the next operator does not rely on its partitioning. A plain join to
    a table just aggregated by the same keys breaks that condition and leaves the hot key in one
    task. Packing the join keys into a struct always satisfies it.
    """
    if not match_nulls:
        lookup_df = lookup_df.dropna(subset=list(keys))
    join_key = struct(*keys)
    keyed_df = lookup_df.withColumn(_KEY, join_key).drop(*keys)
    return rows.withColumn(_KEY, join_key).join(keyed_df, _KEY, how).drop(_KEY)


def semi_join(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a null-safe semi join, prefiltering so that few unmatched rows are shuffled."""
    lookup_df = lookup_df.select(*keys).distinct()
    if _allows_broadcasts(rows.sparkSession):
        rows, _ = _split_by_key_bitmap(rows, lookup_df, keys)
    return lookup(rows, lookup_df, keys, "semi", match_nulls=True)


def anti_join(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a null-safe anti join, prefiltering so that few unmatched rows are shuffled."""
    lookup_df = lookup_df.select(*keys).distinct()
    if not _allows_broadcasts(rows.sparkSession):
        return lookup(rows, lookup_df, keys, "anti", match_nulls=True)
    candidates_df, unmatched_df = _split_by_key_bitmap(rows, lookup_df, keys)
    return unmatched_df.union(
        lookup(candidates_df, lookup_df, keys, "anti", match_nulls=True)
    )


def can_broadcast(spark: SparkSession, measured_bytes: int) -> bool:
    """Return whether the size is within the broadcast limit and the session allows broadcasts."""
    return measured_bytes <= BROADCAST_BYTES and _allows_broadcasts(spark)


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` into the configured number of shuffle partitions, regardless of size.

    Use this before a step that multiplies rows, because AQE cannot anticipate the fan-out.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _allows_broadcasts(spark: SparkSession) -> bool:
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def _split_by_key_bitmap(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `lookup_df`.

    Uses a bounded bitmap of hashed keys, which can be broadcast however large `lookup_df` is.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), BROADCAST_BYTES // _BYTES_PER_WORD + 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, 64).cast("int")
    )
    bitmap = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    might_match = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined_df.filter(might_match).select(rows.columns), joined_df.filter(
        ~might_match
    ).select(rows.columns)
