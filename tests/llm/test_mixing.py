"""Tests that raking meets the target marginals and sampling follows the probabilities."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from optionledger.llm.mixing import calibrate, mix, with_tokens_and_topic
from optionledger.llm.queries import MIX_SHARE, MIX_TARGETS, source_mix
from optionledger.llm.raking import Raking, Target
from tests.llm.corpus import make_documents, table, with_conflicting_columns
from tests.support import LARGE_DATA_CONFIG, assert_same_rows, collect_rows, settings

DOCS_SCHEMA = "doc_id bigint, source string, lang string, topic int, n_tokens bigint"
TARGETS = {
    "source": Target({"web": 0.5, "books": 0.3, None: 0.2}),
    "lang": Target({"en": 0.6}, exponent=0),
    "topic": Target(exponent=0),
}
DISTRIBUTED_RAKING = Raking(cells_in_memory=0)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["web"] * 7 + ["books", "books", None]
    languages = ["en"] * 6 + ["de", "de", "fr"]
    columns = sources, languages, [0, 0, 1, 1, 2], range(1, 200)
    return table(
        spark, DOCS_SCHEMA, [(n, *map(rng.choice, columns)) for n in range(40_000)]
    )


def sum_tokens_by(df, column: str, weight: str) -> dict:
    total = F.sum(col("n_tokens") * expr(weight).cast("double"))
    return dict(collect_rows(df.groupBy(column).agg(total)))


def test_expected_and_sampled_tokens_match_target_marginals(spark, docs):
    budget = 0.25 * docs.agg(F.sum("n_tokens")).first()[0]
    shares = {
        "source": TARGETS["source"].shares,
        "lang": {"en": 0.6, "de": 0.2, "fr": 0.2},
        "topic": dict.fromkeys(range(3), 1 / 3),
    }
    with settings(spark, LARGE_DATA_CONFIG):
        mixed_df = mix(docs, TARGETS, 0.25)
        assert mixed_df.agg(F.max("probability")).first()[0] == 1
        for column, column_shares in shares.items():
            expected = {value: share * budget for value, share in column_shares.items()}
            assert sum_tokens_by(mixed_df, column, "probability") == pytest.approx(
                expected, rel=1e-4
            )
            assert sum_tokens_by(mixed_df, column, "sampled") == pytest.approx(
                expected, rel=0.06
            )


def test_raking_preserves_odds_ratio_between_two_columns(spark):
    rows = [
        (n, *cell, 0, 100) for n, cell in enumerate(["ax"] * 4 + ["ay", "bx", "by"])
    ]
    uniform_targets = dict.fromkeys(["source", "lang"], Target(exponent=0))
    rates_df = calibrate(
        table(spark, DOCS_SCHEMA, rows), uniform_targets, keep_share=120 / 700
    )
    assert_same_rows(
        collect_rows(
            rates_df.select("source", "lang", col("tokens") * col("probability"))
        ),
        [("a", "x", 40.0), ("a", "y", 20.0), ("b", "x", 20.0), ("b", "y", 40.0)],
        rel=1e-4,
    )


def test_target_caps_at_available_tokens_and_excludes_zero_shares():
    target = Target({"scarce": 0.5, "unwanted": 0.0}, exponent=1)
    target_tokens = target.tokens(
        ["scarce", "unwanted", "a", "b"], np.array([10.0, 99, 200, 100]), 100
    )
    assert target_tokens == pytest.approx([10, 0, 60, 30])


@pytest.mark.parametrize(
    "raking", [Raking(), DISTRIBUTED_RAKING], ids=["in memory", "in Spark"]
)
def test_conflicting_targets_prioritise_first_and_log_warning(spark, caplog, raking):
    docs = table(spark, DOCS_SCHEMA, [(0, "a", "x", 0, 100), (1, "b", "y", 0, 100)])
    rates_df = calibrate(
        docs, {"source": Target({"a": 0.8}), "lang": Target({"x": 0.3})}, 0.5, raking
    )
    assert_same_rows(
        collect_rows(rates_df.select("source", "probability")), [("a", 0.8), ("b", 0.2)]
    )
    assert "cannot all be met" in caplog.text


def test_sampling_depends_only_on_id_and_seed(docs):
    baseline, repartitioned, reseeded = (
        set(
            collect_rows(
                mix(df, TARGETS, 0.25, seed).filter("sampled").select("doc_id")
            )
        )
        for df, seed in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [(1, "a", "x", 0, 50)] * 2 + [
        (None, None, None, None, None),
        (3, "b", None, 1, -5),
    ]
    docs = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, rows), "probability", "sampled", "tokens"
    )
    mixed_df = mix(docs, dict.fromkeys(TARGETS, Target()), 0.5)
    assert_same_rows(
        collect_rows(mixed_df.select("doc_id", "probability", "tokens")),
        [(1, 0.5, "clash"), (1, 0.5, "clash"), (None, 1.0, "clash"), (3, 1.0, "clash")],
    )


@pytest.mark.parametrize(
    "raking", [Raking(), DISTRIBUTED_RAKING], ids=["in memory", "in Spark"]
)
def test_handles_empty_input_and_zero_tokens(spark, raking):
    assert (
        collect_rows(mix(table(spark, DOCS_SCHEMA, []), TARGETS, 0.5, raking=raking))
        == []
    )
    nulls_df = table(spark, DOCS_SCHEMA, [(0, None, None, None, None)])
    assert collect_rows(calibrate(nulls_df, {"source": Target()}, 0.5, raking)) == [
        (None, 0, 1.0)
    ]


def test_distributed_raking_matches_in_memory_raking(spark, docs):
    # Books have too few tokens to reach their target share, and French is excluded.
    targets = TARGETS | {
        "source": Target({"books": 0.7, None: 0.1}),
        "lang": Target({"fr": 0}, exponent=0.7),
    }
    expected = collect_rows(calibrate(docs, targets, 0.4, Raking(max_sweeps=3)))
    with settings(spark, LARGE_DATA_CONFIG):
        rates_df = calibrate(
            docs, targets, 0.4, Raking(max_sweeps=3, cells_in_memory=20)
        )
        assert_same_rows(collect_rows(rates_df), expected, rel=1e-12)
    assert len(expected) == 27 and {0, 1} < {
        probability for *_, probability in expected
    }


def test_counts_words_as_tokens_and_derives_topic_from_most_frequent_long_word(spark):
    texts = [
        "Gardens a a a",
        " gardens engines GARDENS\n",
        "engine " * 700_000,
        "a b",
        "",
        None,
    ]
    enriched_df = with_tokens_and_topic(
        with_conflicting_columns(make_documents(spark, texts), "topic"), topics=10**6
    )
    tokens, topics = zip(
        *collect_rows(enriched_df.sort("doc_id").select("n_tokens", "topic"))
    )
    assert tokens == (4, 3, 700_000, 2, 0, 0)
    assert topics[0] == topics[1] != topics[2] and topics[3:] == (None, None, None)


def test_source_mix_meets_targets_on_sample_documents(spark, data_dir):
    mixed_df = source_mix(spark, data_dir)
    for column, target in MIX_TARGETS.items():
        input_tokens = sum_tokens_by(mixed_df, column, "1")
        available = np.array(list(input_tokens.values()))
        target_tokens = target.tokens(
            list(input_tokens), available, MIX_SHARE * available.sum()
        )
        expected = sum_tokens_by(mixed_df, column, "probability")
        assert (
            abs([expected[value] for value in input_tokens] - target_tokens).max()
            <= 1e-6 * target_tokens.sum()
        )
