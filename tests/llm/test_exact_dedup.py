"""Tests for exact deduplication against a reference that groups by normalised text."""

import random
from collections import defaultdict

import pytest

from optionledger.llm.exact_dedup import Fingerprint, find_exact_duplicates
from optionledger.llm.queries import exact_duplicate_groups
from tests.llm.corpus import make_documents, table, with_conflicting_columns
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    settings,
)


def normalised(text: str | None) -> bytes:
    return b"".join((text or "").encode().split())


def reference_exact_dedup(docs) -> list[tuple]:
    groups = defaultdict(set)
    for doc_id, text in docs:
        groups[normalised(text)].add((-len(text or ""), doc_id))
    return [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    ]


def random_texts(count: int) -> list[str | None]:
    rng = random.Random(count)
    alphabet = "aaab é\u00a0🚗\t\n\v\f\r"
    return [
        None,
        *("".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(count)),
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 3, 1 << 16])
def test_fingerprint_matches_polynomial_hash_for_any_chunk_size(spark, chunk_bytes):
    texts = [*random_texts(20), "long " * 300]
    fingerprint = Fingerprint(chunk_bytes)

    def polynomial_hash(data: bytes, prime: int) -> int:
        return (
            sum(byte * pow(fingerprint.base, n, prime) for n, byte in enumerate(data))
            % prime
        )

    assert_same_rows(
        collect_rows(
            fingerprint.of(make_documents(spark, texts)).select(
                "doc_id", "fingerprint.*"
            )
        ),
        [
            (
                doc_id,
                len(data),
                *(polynomial_hash(data, prime) for prime in fingerprint.primes),
            )
            for doc_id, data in enumerate(map(normalised, texts))
        ],
    )


def test_random_texts_match_reference_with_large_data_config(spark):
    texts = random_texts(500)
    with settings(spark, LARGE_DATA_CONFIG):
        result = collect_rows(
            find_exact_duplicates(
                make_documents(spark, texts), Fingerprint(chunk_bytes=4)
            )
        )
    assert_same_rows(result, reference_exact_dedup(enumerate(texts)))


def test_fingerprint_collisions_do_not_merge_different_texts(spark):
    texts = ["xxabc", "xxacb", "xx a b c", "xxcba", "xx acb", "xxcba", "other"]
    byte_sum_fingerprint = Fingerprint(chunk_bytes=2, primes=(251,), base=1)
    result_df = find_exact_duplicates(
        make_documents(spark, texts), byte_sum_fingerprint
    )
    assert_same_rows(collect_rows(result_df), reference_exact_dedup(enumerate(texts)))


def test_handles_long_texts_duplicate_rows_and_conflicting_columns(spark):
    long_text = "many words " * 500_000
    rows = [
        (1, long_text),
        (2, long_text + "\n"),
        (2, long_text + "\n"),
        (3, long_text + "."),
        (4, "x"),
        (4, "x"),
    ]
    docs_df = table(spark, "doc_id bigint, text string", [*rows, (None, "x")])
    result_df = find_exact_duplicates(
        with_conflicting_columns(docs_df, "keep_id", "chunk", "bytes", "fingerprint")
    )
    assert_same_rows(collect_rows(result_df), reference_exact_dedup(rows))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_exact_duplicates(make_documents(spark, []))) == []


def test_sample_documents_match_reference_sql(spark, data_dir):
    result_df = exact_duplicate_groups(spark, data_dir)
    assert assert_matches_sql(result_df, exact_duplicate_groups, data_dir) > 0
