"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from optionledger.operators.joins import lookup
from optionledger.sources.scratch import materialize

# Number of Arrow batches a task holds in memory at once (a million edges by default).
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column string edge list with a `component`, the ID of one member.

    Each iteration contracts every node into its local leader and keeps only the edges between
    different leaders. Leaders are chosen by a hash that is reseeded every iteration, so the graph
    shrinks by a constant factor each time and a long chain takes O(log n) iterations. Edges are
    never grouped by node, so high-degree nodes do not cause skew.
    """
    edges = materialize(edges.toDF("left", "right").distinct())
    leader_mappings: list[DataFrame] = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            materialize(_find_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    # Later iterations produce smaller mappings, so resolve them in reverse order.
    components = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        resolved_df = lookup(
            leaders, components.toDF("leader", "component"), ["leader"]
        )
        components = resolved_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash reachable within a chunk of edges."""

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            table = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays(
                table["left"].chunks + table["right"].chunks
            ).dictionary_encode()
            hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
            hashes[endpoints.indices] = np.concatenate(
                [table["left_draw"], table["right_draw"]]
            )

            # Union-find: index nodes in hash order, then link higher indices to lower ones until
            # both endpoints of every edge have the same leader.
            hash_order = np.argsort(hashes)
            left, right = np.argsort(hash_order)[endpoints.indices].reshape(2, -1)
            leader = np.arange(len(hashes))
            while (left != right).any():
                np.minimum.at(leader, np.maximum(left, right), np.minimum(left, right))
                while (leader != leader[leader]).any():
                    leader = leader[leader]
                left, right = leader[left], leader[right]

            nodes = endpoints.dictionary.take(hash_order)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "leader": nodes.take(leader),
                    "draw": hashes[hash_order][leader],
                }
            )

    hash_cols = {f"{side}_draw": xxhash64(lit(seed), side) for side in edges.columns}
    return (
        edges.withColumns(hash_cols)
        .mapInArrow(find_local_leaders, "node string, leader string, draw bigint")
        .groupBy("node")
        .agg(F.min(struct("draw", "leader"))["leader"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    edges = lookup(edges, leaders.toDF("left", "one"), ["left"])
    edges = lookup(edges, leaders.toDF("right", "other"), ["right"])
    return (
        edges.filter(col("one") != col("other"))
        .select(
            least("one", "other").alias("left"), greatest("one", "other").alias("right")
        )
        .distinct()
    )
