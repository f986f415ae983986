"""Corpus sampling that matches target token distributions over several columns at once."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, shiftrightunsigned, xxhash64

from optionledger.llm.batches import apply_batch_udf
from optionledger.llm.columns import sanitize_text, with_fields
from optionledger.llm.raking import Raking, Target
from optionledger.llm.words import split_words
from optionledger.operators.joins import lookup

_MIN_KEYWORD_LENGTH = 6


def with_tokens_and_topic(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Add `n_tokens` and `topic` for mixing, replacing any columns with those names.

    `n_tokens` counts whitespace-separated words. `topic` is a hash bucket of the text's most
    frequent word of at least six characters, or null if it has no such word.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts))
        text_ids, word_ids, counts = words.bags()
        is_keyword = (
            pc.utf8_length(words.vocabulary).to_numpy() >= _MIN_KEYWORD_LENGTH
        )[word_ids]
        hashes = (words.hashes() >> np.uint64(32)).astype(np.int64)
        top_keyword = np.zeros(len(texts), np.int64)
        np.maximum.at(
            top_keyword,
            text_ids[is_keyword],
            counts[is_keyword] << 32 | hashes[word_ids[is_keyword]],
        )
        topic = pa.array(
            (top_keyword & 0xFFFFFFFF) % topics, pa.int32(), mask=top_keyword == 0
        )
        return pa.StructArray.from_arrays(
            [np.diff(words.offsets), topic], ["n_tokens", "topic"]
        )

    return with_fields(
        docs,
        apply_batch_udf(
            extract_features, sanitize_text(), "n_tokens bigint, topic int"
        ),
    )


def calibrate(
    docs: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    raking: Raking = Raking(),
) -> DataFrame:
    """Return `tokens` and a sampling `probability` for each stratum of the target columns.

    Iterative proportional fitting scales the probabilities to each column's targets in turn, capped
    at 1, until each has its share of the budget: `keep_share` of all tokens. The number of strata
    is unbounded. Targets can conflict, for example when a source has only one language. In that
    case a warning reports the deviation, and the first column takes precedence. Null or negative
    `n_tokens` count as zero.
    """
    if not targets or not 0 < keep_share <= 1:
        raise ValueError("Mixing needs a target, and a share to keep in (0, 1]")
    strata = docs.groupBy(*targets).agg(
        F.sum(greatest("n_tokens", lit(0))).alias("tokens")
    )
    return raking.fit(strata, targets, keep_share)


def mix(
    docs: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    seed: int = 0,
    raking: Raking = Raking(),
) -> DataFrame:
    """Add each row's `probability` from `calibrate` and a `sampled` flag.

    `docs` has `doc_id`, `n_tokens` and the target columns. Sampling depends only on id and seed, so
    it is deterministic across runs and duplicate rows. The two new columns replace any of the
    same name; all others pass through. Empty input returns an empty result.
    """
    sampling_rates = calibrate(docs, targets, keep_share, raking).drop("tokens")
    uniform_draw = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) / 2**53
    docs_with_rates = lookup(
        docs.drop("probability"), sampling_rates, list(targets), match_nulls=True
    )
    return docs_with_rates.withColumn("sampled", uniform_draw < col("probability"))
