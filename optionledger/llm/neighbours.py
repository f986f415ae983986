"""Approximate nearest neighbour search by Euclidean distance, using an LSH forest.

Each tree hashes a vector to 64 bits, one per random hyperplane, and keeps the hashes sorted so
that those with a common prefix form a range (Bawa, Condie and Ganesan, 2005). A query descends to
its longest prefix match, then ascends all trees synchronously. It stops once any closer vector
would have been found with the target probability (Aumüller et al., 2019), so the search ends
earlier when the neighbours are well separated from the other vectors.

With many shards, most contain none of a query's neighbours and, searched independently, would
ascend almost to the root. A first pass therefore takes only each shard's longest prefix matches.
The best of these bound the radius that each shard must search in the second pass.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    row_number,
    sequence,
    size,
)

from optionledger.llm.batches import concat_ranges
from optionledger.llm.columns import hash_bucket
from optionledger.llm.tables import checkpoint_and_clean_shuffle
from optionledger.operators.joins import repartition_by_keys

_BITS = 64
# Masks for the bits after the prefix, for each prefix length from the full hash down to zero.
_SUFFIX_MASKS = np.array(
    [(1 << suffix_bits) - 1 for suffix_bits in range(_BITS + 1)], np.uint64
)
_VECTOR_BATCH_SIZE = 256


@dataclass(frozen=True)
class ForestConfig:
    """Index and search settings for the LSH forest.

    Each true neighbour is found with probability at least `recall`; 1 makes the search exact.
    Vectors are hash-partitioned into shards of about `shard_numbers` components, each with its own
    forest. Queries are split into blocks of the same size and replicated to every shard.
    """

    trees: int = 64
    recall: float = 0.95
    shard_numbers: int = 1 << 20
    seed: int = 0

    def __post_init__(self):
        if self.trees < 1 or not 0 < self.recall <= 1:
            raise ValueError("A forest needs a tree, and a recall in (0, 1]")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return `k` neighbours per `query_id`: 1-based `rank`, `vec_id` and exact distance as `score`.

    Both inputs have `vec_id` and `embedding`; other columns are ignored. A query searches vectors
    of the same dimension, excluding its own id, and returns all of them if there are fewer than
    `k`. Ties go to the smaller id, and duplicate rows count once. Rows with a null id are skipped,
    as are vectors that are null, zero or contain a null or non-finite component. Empty input
    returns no rows.
    """
    vectors = _select_valid_vectors(vectors)
    queries = _select_valid_vectors(queries)
    partition_counts = {
        "shard": _estimate_num_partitions(vectors, forest),
        "block": _estimate_num_partitions(queries, forest),
    }
    if partition_counts["shard"] == 1 or forest.recall == 1:
        return _run_search_pass(
            vectors,
            queries.withColumn("limit", lit(math.inf)),
            k,
            forest,
            partition_counts,
        )

    first_pass = _run_search_pass(
        vectors, queries.withColumn("limit", lit(0.0)), k, forest, partition_counts
    )
    limits = checkpoint_and_clean_shuffle(
        first_pass.groupBy("query_id").agg(F.max("score")).toDF("vec_id", "limit")
    )
    return _run_search_pass(
        vectors, queries.join(limits, "vec_id"), k, forest, partition_counts
    )


def _run_search_pass(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    forest: ForestConfig,
    partition_counts: dict[str, int],
) -> DataFrame:
    """Merge each shard's top `k`. The recall target holds only within the query's `limit`."""

    def group_by_cell(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        df = df.select(
            "*",
            size("embedding").alias("dimensions"),
            hash_bucket("vec_id", partition_counts[salt_col])
            .cast("int")
            .alias(salt_col),
            explode(sequence(lit(0), lit(partition_counts[replica_col] - 1))).alias(
                replica_col
            ),
        )
        return repartition_by_keys(df, "dimensions", *partition_counts).groupBy(
            "dimensions", *partition_counts
        )

    cells = group_by_cell(vectors, "shard", "block").cogroup(
        group_by_cell(queries, "block", "shard")
    )
    candidates = cells.applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, forest),
        "query_id bigint, vec_id bigint, score double",
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _estimate_num_partitions(df: DataFrame, forest: ForestConfig) -> int:
    """Estimate the partition count. Each vector counts as at least one value per tree hash."""
    total_values = df.agg(
        F.sum(greatest(size("embedding"), lit(forest.trees)))
    ).first()[0]
    return math.ceil((total_values or 1) / forest.shard_numbers)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, forest: ForestConfig
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block) and k > 0:
        index = _ShardIndex(forest, *_to_matrix(shard))
        ids, queries, limits = _to_matrix(block, "limit")
        for start in range(0, len(ids), _VECTOR_BATCH_SIZE):
            batch = queries[start : start + _VECTOR_BATCH_SIZE]
            search_args = zip(ids[start:], limits[start:], batch, *index.descend(batch))
            for query_id, limit, query, *bounds in search_args:
                neighbour_ids, distances = index.ascend(
                    query_id, query, *bounds, k, limit
                )
                results.append(
                    (np.full(len(neighbour_ids), query_id), neighbour_ids, distances)
                )
    return pa.table(
        [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
    )


class _ShardIndex:
    """The LSH forest for one shard. The hyperplanes pass through the shard's centroid."""

    def __init__(self, forest: ForestConfig, ids: np.ndarray, vectors: np.ndarray):
        self._forest = forest
        self._ids = ids
        self._vectors = vectors
        self._centre = vectors.mean(axis=0)
        radii = np.linalg.norm(vectors - self._centre, axis=1)
        self._radii = radii.min(), radii.max()
        shape = (vectors.shape[1], forest.trees * _BITS)
        self._planes = np.random.default_rng(forest.seed).standard_normal(shape)
        hashes = self._strings(vectors)
        self._rows = np.argsort(hashes, axis=1)
        self._sorted = np.take_along_axis(hashes, self._rows, axis=1)

    def descend(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of matching hashes, by query, prefix length and tree."""
        trees = list(zip(self._sorted, self._strings(queries)[:, :, None]))
        starts = [tree.searchsorted(hashes & ~_SUFFIX_MASKS) for tree, hashes in trees]
        ends = [
            tree.searchsorted(hashes | _SUFFIX_MASKS, "right") for tree, hashes in trees
        ]
        tree_offsets = np.arange(self._forest.trees) * len(self._ids)
        return (
            np.stack(starts, axis=-1) + tree_offsets,
            np.stack(ends, axis=-1) + tree_offsets,
        )

    def ascend(
        self,
        query_id: int,
        query: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        k: int,
        limit: float = math.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search progressively shorter prefixes and return the nearest ids and their distances."""
        seen = self._ids == query_id
        top_k = np.empty(0, np.int64)
        distances = np.empty(0)
        low = high = starts[0]
        # Most levels add no candidates, so skip to just below the next level that does.
        expanding_levels = np.flatnonzero(
            np.diff((ends - starts).sum(axis=1), prepend=0)
        )
        for level in [*(expanding_levels[1:] - 1).tolist(), _BITS]:
            start, end = starts[level], ends[level]
            frontier = concat_ranges(
                np.append(start, high), np.append(low - start, end - high)
            )
            low, high = start, end
            prev_seen = seen.copy()
            seen[self._rows.take(frontier)] = True
            if len(candidates := np.flatnonzero(seen > prev_seen)):
                top_k, distances = self._closest(query, top_k, distances, candidates, k)
            if len(top_k) == k and self._sure(
                query, min(distances[-1], limit), _BITS - level
            ):
                break
        return self._ids[top_k], distances

    def _closest(
        self,
        query: np.ndarray,
        top_k: np.ndarray,
        distances: np.ndarray,
        candidates: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        diffs = self._vectors.take(candidates, axis=0)
        diffs -= query
        new_distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
        in_range = new_distances <= (distances[-1] if len(top_k) == k else np.inf)
        top_k = np.append(top_k, candidates[in_range])
        distances = np.append(distances, new_distances[in_range])
        order = np.lexsort((top_k, distances))[:k]
        return top_k[order], distances[order]

    def _sure(self, query: np.ndarray, distance: float, prefix_length: int) -> bool:
        """Check whether this prefix length meets the recall target within `distance`."""
        query_radius = math.dist(query, self._centre)
        # Apply the law of cosines at the radius in this shard that maximizes the angle.
        radius = min(
            max(math.sqrt(max(query_radius**2 - distance**2, 0)), self._radii[0]),
            self._radii[1],
        )
        cosine = (
            (query_radius**2 + radius**2 - distance**2) / (2 * query_radius * radius)
            if query_radius * radius
            else -1
        )
        collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return (
            1 - collision_prob**prefix_length
        ) ** self._forest.trees < 1 - self._forest.recall

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the 64-bit hashes, indexed by tree and vector."""
        batches = np.array_split(vectors, math.ceil(len(vectors) / _VECTOR_BATCH_SIZE))
        bits = [
            np.packbits((batch - self._centre) @ self._planes > 0, axis=1)
            for batch in batches
        ]
        return np.ascontiguousarray(np.concatenate(bits).view(np.uint64).T)


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    df = df.filter(isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0))
    return df.select(
        col("vec_id").cast("bigint").alias("vec_id"), vector.alias("embedding")
    )


def _to_matrix(table: pa.Table, *columns: str) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct ids, their vectors as a float64 matrix, and any `columns`."""
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    vectors = pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)
    extra_columns = [table[name].to_numpy()[first_indices] for name in columns]
    return ids, vectors[first_indices].astype(np.float64), *extra_columns
