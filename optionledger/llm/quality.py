"""A factorisation machine (Rendle, 2010) that scores the quality of documents."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from optionledger.llm.batches import apply_batch_udf
from optionledger.llm.columns import hash_bucket
from optionledger.llm.quality_features import (
    FEATURE_TYPE,
    NUM_FEATURES,
    SparseRows,
    featurise,
    build_feature_inputs,
)
from optionledger.llm.tables import checkpoint_and_clean_shuffle
from optionledger.operators.joins import can_broadcast, repartition_by_keys

_SHARD_EXAMPLES = 2000
_BATCH_EXAMPLES = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Training uses up to `max_examples` labelled documents, sampled by lowest ID hash and
    partitioned into shards. In each of the `passes` epochs, a task runs `steps` Adagrad steps on
    each shard, and the resulting parameters are averaged across shards.
    """

    max_examples: int = 20_000
    rank: int = 8
    passes: int = 3
    steps: int = 64
    learning_rate: float = 0.1
    penalty: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier. Row 0 of `parameters` holds linear weights; the rest hold latent factors."""

    parameters: np.ndarray
    metadata: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        training: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Train a model to predict `labels.quality` from the `text` and `metadata` columns of `docs`.

        The tables are joined on `doc_id`. Labels other than 0 and 1 are ignored, and multiple labels
        for an ID are averaged. With no training examples, the model scores every document 0.5.
        """
        sampled_labels = checkpoint_and_clean_shuffle(
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
            .join(docs.select("doc_id"), "doc_id", "semi")
            .orderBy(xxhash64("doc_id", lit(training.seed)), "doc_id")
            .limit(training.max_examples)
        )
        num_examples = sampled_labels.count()
        parameters = np.zeros((1 + training.rank, NUM_FEATURES), np.float32)
        if num_examples == 0:
            return cls(parameters, metadata)
        parameters[1:] = np.random.default_rng(training.seed).normal(
            0, 0.01, parameters[1:].shape
        )

        use_broadcast = can_broadcast(docs.sparkSession, num_examples * 64)
        features = apply_batch_udf(
            lambda rows: featurise(rows).to_arrow(), col("inputs"), FEATURE_TYPE
        )
        examples = checkpoint_and_clean_shuffle(
            docs.select("doc_id", build_feature_inputs(docs, metadata).alias("inputs"))
            .join(
                broadcast(sampled_labels) if use_broadcast else sampled_labels, "doc_id"
            )
            .withColumn(
                "shard",
                hash_bucket("doc_id", math.ceil(num_examples / _SHARD_EXAMPLES)),
            )
            .select("shard", "doc_id", "label", features.alias("features"))
        )
        for epoch in range(training.passes):
            parameters = _train_epoch(examples, parameters, training, epoch)
        return cls(parameters, metadata)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (the probability of label 1) and `predicted` (1 if `score` >= 0.5, else 0).

        Each row is scored on its full text, with null treated as empty. Null metadata is a distinct
        value. Existing columns with these two names are overwritten; all others pass through.
        """
        parameters = self.parameters

        def predict_proba(rows: pa.StructArray) -> pa.Array:
            return pa.array(_sigmoid(log_odds(parameters, featurise(rows))[0]))

        scored = docs.withColumn(
            "score",
            apply_batch_udf(
                predict_proba, build_feature_inputs(docs, self.metadata), "double"
            ),
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def log_odds(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's log-odds, plus the per-feature terms and row sums needed for the gradient.

    The sum of pairwise products equals half the square of the sum minus half the sum of squares,
    so computing the interactions is linear rather than quadratic in the number of features.
    """
    terms = parameters.take(rows.features, axis=1) * rows.values
    sums = np.add.reduceat(terms, rows.offsets[:-1], axis=1).astype(np.float64)
    sum_squares = np.add.reduceat(np.square(terms[1:]).sum(axis=0), rows.offsets[:-1])
    return sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_squares) / 2, terms, sums


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _train_epoch(
    examples: DataFrame, parameters: np.ndarray, training: TrainingConfig, epoch: int
) -> np.ndarray:
    """Train each shard from the same parameters and average the results, weighted by shard size."""

    def train_shard(shard: pa.Table) -> pa.Table:
        fitted = _run_adagrad(
            parameters.copy(), shard.sort_by("doc_id"), training, epoch
        )
        return pa.table({"examples": [len(shard)], "parameters": [fitted.tobytes()]})

    shards = repartition_by_keys(examples, "shard").groupBy("shard")
    results = shards.applyInArrow(
        train_shard, "examples bigint, parameters binary"
    ).collect()
    shard_sizes, shard_parameters = zip(*sorted(results))
    mean = np.average(
        [np.frombuffer(data, np.float32) for data in shard_parameters],
        axis=0,
        weights=shard_sizes,
    )
    return mean.astype(np.float32).reshape(parameters.shape)


def _run_adagrad(
    parameters: np.ndarray, shard: pa.Table, training: TrainingConfig, epoch: int
) -> np.ndarray:
    """Run mini-batch Adagrad on the logistic loss, decaying the learning rate with each epoch."""
    examples = SparseRows.from_arrow(shard["features"])
    labels = shard["label"].to_numpy()
    order = np.random.default_rng([training.seed, epoch]).permutation(len(labels))
    squared_grad_sum = np.full_like(parameters, 1e-3)
    for indices in np.resize(order, (training.steps, _BATCH_EXAMPLES)):
        batch = examples.take(indices)
        logits, terms, sums = log_odds(parameters, batch)
        lengths = np.diff(batch.offsets)
        partials = np.repeat(sums, lengths, axis=1) - terms
        partials[0] = 1
        partials *= (
            np.repeat(_sigmoid(logits) - labels[indices], lengths)
            * batch.values
            / len(indices)
        )
        gradient = np.array(
            [np.bincount(batch.features, row, NUM_FEATURES) for row in partials], "f4"
        )
        gradient += training.penalty * parameters
        squared_grad_sum += np.square(gradient)
        parameters -= (
            training.learning_rate / (1 + epoch) * gradient / np.sqrt(squared_grad_sum)
        )
    return parameters
