"""Tests for the Jaccard similarity join against a brute-force, all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from optionledger.llm import jaccard
from optionledger.llm.jaccard import JaccardJoin
from optionledger.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    make_documents,
    table,
    with_conflicting_columns,
    random_words,
)
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    collect_rows,
    settings,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    " \t\n",
    "One",
    "ONE\n",
    "one two",
    "É",
    "é",
    "a\u00a0b",
    "a b",
]


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_similar_pairs(
    shingle_sets: list[frozenset], threshold: str
) -> list[tuple]:
    return [
        (left, right, overlap, overlap / len(shingle_sets[left] | shingle_sets[right]))
        for left, right in combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[left] & shingle_sets[right]))
        and overlap
        >= Fraction(threshold) * len(shingle_sets[left] | shingle_sets[right])
    ]


def reference_components(texts, width: int = 5, threshold: str = "0.8") -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in texts]
    labels = list(range(len(shingle_sets)))
    for left, right, *_ in reference_similar_pairs(shingle_sets, threshold):
        low, high = sorted((labels[left], labels[right]))
        labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingle_set), labels[i]) for i, shingle_set in enumerate(shingle_sets)
    ]


def make_near_duplicates(seed: int) -> list[str]:
    """Generate clusters of edited and truncated texts, with many pairs near any given threshold."""
    rng, texts = random.Random(seed), []
    shared_passage = random_words(rng, 30)
    for length in (6, 8, 9, 12, 20, 40, 80, 200):
        cluster = [random_words(rng, length) + shared_passage * (length % 20 == 0)]
        for _ in range(25):
            variant = rng.choice(cluster)[: rng.choice([None, None, -1, -3])]
            if variant and rng.random() < 0.6:
                variant[rng.randrange(len(variant))] = random_words(rng, 1)[0]
            cluster.append(variant)
        texts += [" ".join(words) for words in cluster]
    rng.shuffle(texts)
    return texts + EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"),
    [
        *((5, "0.8", boundary) for boundary in (None, 0, 44, 10**6)),
        (2, "0.6", 9),
        (1, "0.4", 9),
    ],
)
def test_pairs_and_components_match_reference_at_any_boundary(
    spark, width, threshold, boundary
):
    texts = make_near_duplicates(seed=width + (boundary or 0))
    shingle_sets = [shingles(text, width) for text in texts]
    representative_ids = {
        shingle_sets.index(shingle_set) for shingle_set in shingle_sets
    }
    join = JaccardJoin(make_documents(spark, texts), width, float(threshold), boundary)
    with settings(spark, LARGE_DATA_CONFIG):
        pairs = collect_rows(join.pairs())
        components = collect_rows(join.components().drop("set_id"))
    assert_same_rows(
        pairs,
        [
            pair
            for pair in reference_similar_pairs(shingle_sets, threshold)
            if {*pair[:2]} <= representative_ids
        ],
    )
    assert_same_rows(components, reference_components(texts, width, threshold))


def test_default_boundary_classifies_small_sets_as_light_and_large_sets_as_heavy(spark):
    assert (
        4
        <= JaccardJoin(make_documents(spark, make_near_duplicates(seed=1))).boundary
        < 200
    )


def test_components_match_reference_when_posting_lists_span_many_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "_BLOCK_LOAD", 2000)
    texts = make_near_duplicates(seed=2)
    result_df = JaccardJoin(make_documents(spark, texts)).components().drop("set_id")
    assert_same_rows(collect_rows(result_df), reference_components(texts))


def test_components_match_reference_when_bucket_count_exceeds_fan_out(
    spark, monkeypatch
):
    monkeypatch.setattr("optionledger.llm.shingles._BUCKET_SHINGLES", 200)
    monkeypatch.setattr("optionledger.llm.shingles._FAN_OUT", 7)
    texts = make_near_duplicates(seed=6)
    result_df = JaccardJoin(make_documents(spark, texts)).components().drop("set_id")
    assert_same_rows(collect_rows(result_df), reference_components(texts))


def test_link_counts_include_exact_duplicates_but_not_empty_texts(spark):
    texts = make_near_duplicates(seed=7)
    pairs = reference_similar_pairs([shingles(text, 5) for text in texts], "0.8")
    expected = Counter(doc_id for pair in pairs for doc_id in pair[:2])
    result_df = (
        JaccardJoin(make_documents(spark, texts))
        .link_counts()
        .select("doc_id", "n_links")
    )
    assert_same_rows(
        collect_rows(result_df),
        [(doc_id, expected[doc_id]) for doc_id in range(len(texts))],
    )


def test_large_near_duplicate_cluster_needs_about_one_comparison_per_document(
    spark, monkeypatch
):
    base_words = random_words(random.Random(3), 300)
    pair_counts = []
    original_verify = JaccardJoin._verified
    texts = [
        [*base_words[: n % 300], f"typo{n}", *base_words[n % 300 + 1 :]]
        for n in range(1500)
    ]

    def count_and_verify(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    result_df = JaccardJoin(make_documents(spark, map(" ".join, texts))).components()
    assert collect_rows(result_df.select("component_id").distinct()) == [(0,)]
    assert sum(pair_counts) < 1.1 * len(texts)


def test_handles_exact_threshold_long_texts_duplicate_rows_and_conflicting_columns(
    spark,
):
    long_doc = random_words(random.Random(4), 150_000)
    texts = [
        " ".join(words)
        for words in ("abcdefghi", "abcdefgh", "abcdefg", long_doc, long_doc[9:])
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[0])]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id int, text string", rows), "size", "group", "set_id"
    )
    expected = reference_components(texts)
    assert [component_id for *_, component_id in expected] == [0, 0, 2, 3, 3]
    result_df = JaccardJoin(docs_df).components().drop("set_id")
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, texts):
    result_df = JaccardJoin(make_documents(spark, texts)).components().drop("set_id")
    assert_same_rows(collect_rows(result_df), reference_components(texts))


def test_sample_documents_match_reference(spark, data_dir):
    docs = sorted(read_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"])
    expected = reference_components([doc["text"] for doc in docs])
    result_df = near_duplicate_groups(spark, data_dir)
    assert_matches_sql(result_df, near_duplicate_groups, data_dir)
    assert_same_rows(
        collect_rows(result_df.drop("set_id")),
        [(docs[i]["doc_id"], size, docs[root]["doc_id"]) for i, size, root in expected],
    )
