"""Tests for the LSH forest against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from optionledger.llm import neighbours
from optionledger.llm.neighbours import ForestConfig, nearest_neighbours
from optionledger.llm.queries import nearest_vectors
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_same_rows,
    read_rows,
    collect_rows,
    settings,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_knn(vectors: dict, query_ids, k: int = 10) -> list[tuple]:
    def get_top_k(query_id: int) -> list[tuple]:
        candidate_ids = vectors.keys() - {query_id}
        return sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in candidate_ids
        )[:k]

    return [
        (query_id, rank, vec_id, distance)
        for query_id in query_ids
        for rank, (distance, vec_id) in enumerate(get_top_k(query_id), start=1)
    ]


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def make_point_cloud(shape: str) -> np.ndarray:
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(3000, 24))
    return {
        "sphere": noise / np.linalg.norm(noise, axis=1, keepdims=True),
        "clusters": 50
        + 0.05 * noise
        + rng.normal(size=(100, 24))[np.arange(3000) // 30],
        "uneven lengths": noise * rng.lognormal(size=(3000, 1)),
    }[shape]


@pytest.mark.parametrize("shape", ["sphere", "clusters", "uneven lengths"])
def test_recall_and_exact_scores(spark, shape):
    vectors = dict(enumerate(make_point_cloud(shape).tolist()))
    df = table(spark, VECTORS_SCHEMA, vectors.items())
    actual = collect_rows(nearest_neighbours(df, df.filter("vec_id % 50 = 0")))
    assert recall(actual, reference_knn(vectors, range(0, 3000, 50))) >= 0.95
    assert [row[3] for row in actual] == pytest.approx(
        [
            math.dist(vectors[query_id], vectors[vec_id])
            for query_id, _, vec_id, _ in actual
        ],
        rel=1e-12,
    )


@pytest.mark.parametrize("shape", ["sphere", "clusters", "uneven lengths"])
def test_recall_across_many_shards(spark, shape):
    vectors = dict(enumerate(make_point_cloud(shape).tolist()))
    df = table(spark, VECTORS_SCHEMA, vectors.items())
    forest = ForestConfig(shard_numbers=20_000)
    actual = collect_rows(
        nearest_neighbours(df, df.filter("vec_id % 50 = 0"), forest=forest)
    )
    assert (
        len(actual) == 600
        and recall(actual, reference_knn(vectors, range(0, 3000, 50))) >= 0.95
    )


@pytest.fixture
def measured(monkeypatch) -> list[int]:
    """Record the rows whose distance to a query is computed."""
    scored_rows = []
    original_closest = neighbours._ShardIndex._closest

    def closest_spy(index, query, best, distances, new_candidates, k):
        scored_rows.extend(new_candidates)
        return original_closest(index, query, best, distances, new_candidates, k)

    monkeypatch.setattr(neighbours._ShardIndex, "_closest", closest_spy)
    return scored_rows


def test_well_separated_clusters_need_few_distance_computations(measured):
    vectors = make_point_cloud("clusters")
    index = neighbours._ShardIndex(ForestConfig(), np.arange(len(vectors)), vectors)
    starts, ends = index.descend(vectors[:1])
    nearest, _ = index.ascend(0, vectors[0], starts[0], ends[0], 10)
    assert max(nearest) < 30 and len(measured) < 60


def test_distance_limit_prunes_search_in_shard_without_true_neighbours(measured):
    cluster, others = np.split(make_point_cloud("clusters"), [30])
    index = neighbours._ShardIndex(ForestConfig(), np.arange(len(others)) + 30, others)
    starts, ends = index.descend(cluster[:1])
    limit = sorted(math.dist(cluster[0], vector) for vector in cluster)[10]
    nearest, _ = index.ascend(0, cluster[0], starts[0], ends[0], 10, limit)
    count_with_limit = len(measured)
    index.ascend(0, cluster[0], starts[0], ends[0], 10)
    assert len(nearest) == 10 and 10 * count_with_limit < len(measured)


def test_full_recall_is_exact_across_shards_and_blocks_with_ties(spark):
    vectors = dict(
        enumerate(np.random.default_rng(2).integers(1, 4, (300, 3)).tolist())
    )
    df = table(spark, VECTORS_SCHEMA, vectors.items())
    with settings(spark, LARGE_DATA_CONFIG):
        actual = collect_rows(
            nearest_neighbours(df, df, 15, ForestConfig(4, 1.0, shard_numbers=300))
        )
    assert_same_rows(actual, reference_knn(vectors, vectors, 15))


@pytest.mark.parametrize(
    "forest",
    [ForestConfig(), ForestConfig(shard_numbers=128)],
    ids=["whole", "sharded"],
)
def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, forest
):
    valid = {1: [1.0, 0.0], 2: [1.0, 0.0], 3: [-4.0, 2.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *valid.items(),
        (3, valid[3]),
        (None, [1.0, 1.0]),
        *enumerate(invalid, start=10),
    ]
    df = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, rows), "shard", "score", "rank", "limit"
    )
    result_df = nearest_neighbours(df, df, forest=forest)
    assert_same_rows(collect_rows(result_df), reference_knn(valid, valid))


def test_empty_tables(spark):
    empty_df = table(spark, VECTORS_SCHEMA, [])
    df = table(spark, VECTORS_SCHEMA, [(1, [1.0])])
    assert (
        collect_rows(nearest_neighbours(empty_df, df))
        == collect_rows(nearest_neighbours(df, empty_df))
        == []
    )


def test_recall_on_sample_embeddings(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(data_dir, "embeddings")
    }
    expected = reference_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    actual = collect_rows(nearest_vectors(spark, data_dir))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
