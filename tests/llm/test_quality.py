"""Tests for the factorisation machine's scoring and its accuracy on held-out documents."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from optionledger.llm.quality import QualityModel, TrainingConfig, log_odds
from optionledger.llm.quality_features import SparseRows
from optionledger.llm.queries import quality_scores
from optionledger.llm.tables import read_corpus_table
from tests.llm.corpus import (
    make_documents,
    random_low_quality_text,
    random_prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, read_rows, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def accuracy(scored_df, labels) -> float:
    is_correct = (col("predicted") == col("quality")).cast("int")
    return scored_df.join(labels, "doc_id").agg(avg(is_correct)).first()[0]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    texts = [
        random_prose(rng, rng.randint(1, 9)) if n % 4 else random_low_quality_text(rng)
        for n in range(400)
    ]
    return make_documents(spark, texts), table(
        spark, LABELS_SCHEMA, [(n, int(n % 4 > 0)) for n in range(400)]
    )


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    parameters = rng.normal(size=(4, 20))
    values = rng.random(9)
    features = rng.permutation(20)[:9]
    expected = [
        sum(parameters[0, features[i]] * values[i] for i in row)
        + sum(
            parameters[1:, features[i]]
            @ parameters[1:, features[j]]
            * values[i]
            * values[j]
            for i, j in combinations(row, 2)
        )
        for row in (range(1), range(1, 9))
    ]
    logits, *_ = log_odds(parameters, SparseRows(np.array([0, 1, 9]), features, values))
    assert logits == pytest.approx(expected)


def test_learning_xor_of_word_and_site_requires_feature_interactions(spark):
    rows = [
        (n, ("left", "right")[n % 2], ("shop", None)[n // 2 % 2]) for n in range(200)
    ]
    docs = table(spark, "doc_id bigint, text string, site string", rows)
    labels = table(spark, LABELS_SCHEMA, [(n, (n + n // 2) % 2) for n in range(200)])
    fm_accuracy, linear_accuracy = (
        accuracy(
            QualityModel.fit(docs, labels, ["site"], TrainingConfig(rank=rank)).score(
                docs
            ),
            labels,
        )
        for rank in (8, 0)
    )
    assert fm_accuracy == 1 and linear_accuracy <= 0.75


def test_fit_on_capped_sample_is_accurate_and_independent_of_partitioning(labelled):
    docs, labels = labelled
    model, repartitioned_model = (
        QualityModel.fit(
            df, labels.filter("doc_id < 300"), training=TrainingConfig(max_examples=150)
        )
        for df in (docs, docs.repartition(7))
    )
    assert np.array_equal(model.parameters, repartitioned_model.parameters)
    assert accuracy(model.score(docs), labels.filter("doc_id >= 300")) >= 0.98


def test_handles_edge_case_texts_duplicates_and_conflicting_columns(spark, labelled):
    docs, labels = labelled
    invalid_labels = table(
        spark, LABELS_SCHEMA, [(1, None), (2, 7), (3, 0), (None, 1), (9999, 0)]
    )
    model = QualityModel.fit(
        with_conflicting_columns(docs.union(docs), "label", "shard", "inputs"),
        labels.union(invalid_labels),
    )
    prose = random_prose(random.Random(2), 5)
    texts = [None, "", " \n", prose, prose, prose + "\n" + "SPAM!! " * 800_000]
    scored_df = model.score(
        with_conflicting_columns(
            make_documents(spark, texts), "score", "predicted", "kept"
        )
    )
    rows = collect_rows(scored_df.sort("doc_id").select("score", "predicted", "kept"))
    scores, predicted, passthrough = zip(*rows)
    assert all(0 <= score <= 1 for score in scores) and set(passthrough) == {"clash"}
    assert (
        scores[0] == scores[1] and scores[3] == scores[4] and predicted[3:] == (1, 1, 0)
    )


def test_empty_training_set_scores_all_documents_one_half(spark, labelled):
    docs, labels = labelled
    model = QualityModel.fit(make_documents(spark, []), labels)
    assert collect_rows(model.score(docs).select("score", "predicted").distinct()) == [
        (0.5, 1)
    ]
    assert collect_rows(model.score(make_documents(spark, []))) == []
    assert collect_rows(model.score(make_documents(spark, [None]))) == [
        (0, None, 0.5, 1)
    ]


def test_held_out_accuracy_without_label_leakage_on_sample_documents(
    spark, data_dir, tmp_path
):
    scored_df = quality_scores(spark, data_dir)
    assert (
        accuracy(
            scored_df.filter("held_out"), read_corpus_table(spark, data_dir, "labels")
        )
        >= 0.97
    )

    held_out_ids = {
        doc_id for doc_id, is_held_out, *_ in collect_rows(scored_df) if is_held_out
    }
    docs = read_rows(data_dir, "documents")
    labels = read_rows(data_dir, "labels")
    modified_dir = write_corpus(
        tmp_path,
        documents=[(doc | {"lang": None, "source": "other"}).values() for doc in docs],
        labels=[
            label.values() for label in labels if label["doc_id"] not in held_out_ids
        ],
    )
    assert_same_rows(
        collect_rows(quality_scores(spark, modified_dir)), collect_rows(scored_df)
    )
