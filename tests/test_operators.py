"""Test the generic operators against brute-force results on small datasets with one hot key."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, sort_array, zeroifnull

from optionledger.operators.components import connected_components
from optionledger.operators.cooccurrence import count_pairs
from optionledger.operators.itemsets import frequent_itemsets
from optionledger.operators.joins import lookup
from optionledger.operators.ordering import SlicedWindow
from tests.support import LARGE_DATA_CONFIG, assert_same_rows, collect_rows, settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture(scope="module")
def baskets() -> list[set[str]]:
    rng = random.Random(1)
    items = [f"i{index:02}" for index in range(13)]
    small_baskets = [
        set(rng.choices(items, range(1, 14), k=rng.randrange(1, 6))) for _ in range(80)
    ]
    return (
        small_baskets
        + [set(items), set(items[:11]), set(items[2:])]
        + [set(items[3:9])] * 3
    )


def baskets_to_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return spark.createDataFrame(rows, "number int, name string")


@pytest.mark.parametrize(
    ("how", "match_nulls", "expected"),
    [
        ("left", False, [(1, "a"), (1, "b"), (2, None), (None, None)]),
        ("inner", True, [(1, "a"), (1, "b"), (None, "c")]),
        ("semi", False, [(1,)]),
        ("anti", False, [(2,), (None,)]),
    ],
)
def test_lookup(spark, how, match_nulls, expected):
    df = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c")], "key int, value string"
    )
    assert_same_rows(
        collect_rows(lookup(df, lookup_df, ["key"], how, match_nulls)), expected
    )


def test_sliced_window_is_correct_when_hot_key_spans_partitions(spark):
    rng = random.Random(1)
    groups = {
        key: [
            rng.choice([1, 5, -3]) if rng.random() < non_null_rate else None
            for _ in range(size)
        ]
        for key, size, non_null_rate in [
            (None, 300, 0.5),
            ("a", 3, 1),
            ("hot", 900, 0.005),
            ("z", 1, 0),
        ]
    }
    rows = [
        (key, pos, value)
        for key, values in groups.items()
        for pos, value in enumerate(values)
    ]
    window = SlicedWindow(["key"], ["at"])
    value = col("value")
    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        sliced_df = window.slice(
            spark.createDataFrame(rows, "key string, at int, value int")
        )
    assert (
        sliced_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
        < 200
    )

    sums_df = window.with_running_sums(sliced_df, so_far=zeroifnull(value))
    assert_same_rows(
        collect_rows(sums_df.select("key", "at", "so_far", "so_far_total")),
        [
            (key, pos, running_sum, sum(filter(None, values)))
            for key, values in groups.items()
            for pos, running_sum in enumerate(
                accumulate(value or 0 for value in values)
            )
        ],
    )
    assert_same_rows(
        collect_rows(
            window.with_previous(sliced_df, "last", value).select("key", "at", "last")
        ),
        [
            (key, pos, next(filter(None, groups[key][:pos][::-1]), None))
            for key, pos, _ in rows
        ],
    )


def test_connected_components_on_chain_star_self_loop_and_cycle(spark):
    chain = [(f"c{index}", f"c{index + 1}") for index in range(600)]
    star = [("hub", f"s\x00{index}") for index in range(300)]
    subgraphs = [chain, star, [("self", "self")], [("x", "y"), ("y", "x")]]
    edges_df = spark.createDataFrame(
        [edge for subgraph in subgraphs for edge in subgraph], "a string, b string"
    )
    members = defaultdict(list)
    for node, component in collect_rows(connected_components(edges_df)):
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        sorted({node for edge in subgraph for node in edge}) for subgraph in subgraphs
    )


@pytest.mark.parametrize(
    ("at_least", "block_items"), [(1, 3), (3, 3), (6, 4), (5, 100)]
)
def test_pair_counts_are_exact(spark, baskets, at_least, block_items):
    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    assert_same_rows(
        collect_rows(
            count_pairs(
                baskets_to_df(spark, baskets), "number", "name", at_least, block_items
            )
        ),
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= at_least
        ],
    )


@pytest.mark.parametrize(("at_least", "few"), [(5, 2), (4, 8), (1000, 8)])
def test_frequent_itemsets_are_exact(spark, baskets, at_least, few):
    counts = Counter(
        subset
        for items in baskets
        for size in range(2, len(items) + 1)
        for subset in combinations(sorted(items), size)
    )
    itemsets_df = frequent_itemsets(
        baskets_to_df(spark, baskets), "number", "name", at_least, few
    )
    assert_same_rows(
        collect_rows(itemsets_df.select(sort_array("items"), "baskets")),
        [(subset, count) for subset, count in counts.items() if count >= at_least],
    )
