"""Feature extraction for the quality model: hashed words, text statistics and metadata."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    log2,
    pmod,
    signum,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from optionledger.llm.batches import to_list_array, lengths_to_offsets, concat_ranges
from optionledger.llm.columns import sanitize_text
from optionledger.llm.words import Words, split_words

# Character classes whose relative frequencies are measured for each text.
_SENTENCE_MARKS = ".,;:?'\"-"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_MARKS,
    "".join(char for char in string.punctuation if char not in _SENTENCE_MARKS),
)

# Feature index layout: word buckets, metadata buckets, the bias term, then the binned statistics.
_WORD_BUCKETS = 1 << 14
_METADATA_BUCKETS = 1 << 10
_STATISTICS = len(_CHARACTER_CLASSES) + 6
_LEVELS = 16
_BIAS_INDEX = _WORD_BUCKETS + _METADATA_BUCKETS
NUM_FEATURES = _BIAS_INDEX + 1 + _STATISTICS * _LEVELS

FEATURE_TYPE = "array<struct<feature:int, value:float>>"


@dataclass(frozen=True)
class SparseRows:
    """A feature matrix in compressed sparse row (CSR) format, with no empty rows.

    Row `i` holds the `features` and `values` from `offsets[i]` to `offsets[i + 1]`.
    """

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.ChunkedArray) -> Self:
        features, values = (
            field.to_numpy() for field in pc.list_flatten(column).flatten()
        )
        return cls(
            lengths_to_offsets(pc.list_value_length(column).to_numpy()),
            features,
            values,
        )

    def to_arrow(self) -> pa.Array:
        pairs = pa.StructArray.from_arrays(
            [self.features, self.values], ["feature", "value"]
        )
        return to_list_array(self.offsets, pairs)

    def take(self, rows: np.ndarray) -> Self:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return type(self)(
            lengths_to_offsets(lengths), self.features[indices], self.values[indices]
        )


def build_feature_inputs(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Build a struct of the text and one hashed feature index per metadata column.

    Numeric values are binned by signed log2 magnitude before hashing.
    """

    def hash_feature(name: str) -> Column:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * floor(log2(F.abs(value.cast("double")) + 1))
        bucket = pmod(xxhash64(lit(name), value), lit(_METADATA_BUCKETS))
        return bucket + _WORD_BUCKETS

    features = array(*map(hash_feature, metadata)).cast("array<bigint>")
    return struct(sanitize_text().alias("text"), features.alias("metadata"))


def featurise(rows: pa.StructArray) -> SparseRows:
    """Extract sparse features from a batch of `build_feature_inputs` structs.

    A word bucket's value is the square root of its relative frequency, so the word features have
    unit L2 norm regardless of text length. Statistics are thermometer-encoded, with one feature per
    threshold reached, so weights learned for one level also apply to higher levels.
    """
    texts = rows.field("text")
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    row_offsets = np.arange(len(rows)) * NUM_FEATURES
    buckets = (words.hashes() % np.uint64(_WORD_BUCKETS)).astype(np.int64)
    metadata = rows.field("metadata").flatten().to_numpy().reshape(len(rows), -1)
    meets_threshold = _compute_text_statistics(texts, words)[
        :, :, None
    ] * _LEVELS >= np.arange(1, _LEVELS + 1)
    row_indices, level_indices = np.nonzero(meets_threshold.reshape(len(rows), -1))
    keys = [
        np.repeat(row_offsets, lengths) + buckets[words.ids],
        (row_offsets[:, None] + metadata).ravel(),
        row_offsets + _BIAS_INDEX,
        row_offsets[row_indices] + _BIAS_INDEX + 1 + level_indices,
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row_indices, features = np.divmod(keys, NUM_FEATURES)
    values = np.sqrt(
        counts / np.where(features < _WORD_BUCKETS, lengths[row_indices], _STATISTICS)
    )
    return SparseRows(
        lengths_to_offsets(np.bincount(row_indices)),
        features.astype("i4"),
        values.astype("f4"),
    )


def _compute_text_statistics(texts: pa.Array, words: Words) -> np.ndarray:
    """Return one row of statistics per text, scaled to lie mostly between 0 and 1."""
    text_indices, word_ids, counts = words.bags()

    def sum_by_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, counts * word_values[word_ids], len(texts))

    word_sizes = pc.binary_length(words.vocabulary).to_numpy()
    data = np.frombuffer(
        words.vocabulary.buffers()[2] or b"", np.uint8, word_sizes.sum()
    )
    num_words = np.maximum(np.diff(words.offsets), 1)
    num_bytes = np.maximum(sum_by_text(word_sizes), 1)
    ratios = []
    for char_class in _CHARACTER_CLASSES:
        in_class = np.isin(np.arange(256), list(char_class.encode()))
        ratios.append(
            sum_by_text(
                np.diff(
                    lengths_to_offsets(in_class[data])[lengths_to_offsets(word_sizes)]
                )
            )
            / num_bytes
        )

    max_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_counts, text_indices, counts)
    lines_by_text = [
        text.split(b"\n") for text in texts.cast(pa.large_binary()).tolist()
    ]
    num_lines, num_distinct_lines = np.array(
        [(len(lines), len(set(lines))) for lines in lines_by_text]
    ).T
    return np.column_stack(
        [
            *np.sqrt(ratios),
            np.sqrt(max_word_counts / num_words),
            np.bincount(text_indices, minlength=len(texts)) / num_words,
            num_bytes / num_words / 16,
            np.log2(num_words) / 16,
            np.log2(1 + num_words / num_lines) / 12,
            1 - num_distinct_lines / num_lines,
        ]
    )
