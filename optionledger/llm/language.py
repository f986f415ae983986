"""Language identification for documents and for spans within multilingual documents."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from optionledger.llm.batches import (
    SLICE_BYTES,
    apply_batch_udf,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from optionledger.llm.columns import sanitize_text, with_fields
from optionledger.llm.scripts import (
    NUM_CLASSES,
    NGRAM_HASH_BITS,
    Alphabet,
    LetterRuns,
    unicode_alphabet,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKETS = 1 << NGRAM_HASH_BITS
# A language is a candidate for scripts that account for more than this fraction of its letters.
_SCRIPT_SHARE = 0.02
_EXCLUDED_SCORE = -1e4
_SPANS_TYPE = "array<struct<start:bigint, end:bigint, lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language script scores and log-probabilities of hashed character n-grams."""

    languages: Sequence[str]
    grams: np.ndarray
    scripts: np.ndarray
    alphabet: Alphabet

    @classmethod
    def fit(cls, docs: DataFrame) -> Self:
        """Fit on n-gram and script counts from the full `text` of rows with a non-null `lang`."""
        alphabet = unicode_alphabet()
        labelled = docs.filter(isnotnull("lang")).select(
            "lang", sanitize_text().alias("text")
        )
        if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
        totals = (
            labelled.mapInArrow(
                lambda batches: _count_features(batches, alphabet),
                "lang string, slot bigint, count double",
            )
            .groupBy("lang", "slot")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        languages, lang_indices = np.unique(
            totals["lang"].to_numpy(), return_inverse=True
        )
        counts = np.zeros((max(len(languages), 1), _BUCKETS + NUM_CLASSES))
        counts[lang_indices, totals["slot"].to_numpy()] = totals["count"].to_numpy()
        ngram_counts, script_counts = np.split(counts, [_BUCKETS], axis=1)

        # Smooth with the mean over all languages to bound the penalty for an unseen n-gram.
        probs = ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
        probs = 0.98 * probs + 0.02 * probs.mean(axis=0) + 1e-8
        is_candidate = script_counts > _SCRIPT_SHARE * script_counts.sum(
            axis=1, keepdims=True
        )
        script_scores = np.where(
            is_candidate | ~is_candidate.any(axis=0), 0, _EXCLUDED_SCORE
        )
        labels = list(languages) or [UNDETERMINED]
        return cls(
            labels,
            np.log(probs, dtype=np.float32),
            script_scores.astype(np.float32),
            alphabet,
        )

    def predict(self, docs: DataFrame, switch_penalty: float = 30.0) -> DataFrame:
        """Add `spans`, `lang_pred` and `score`, replacing any columns with those names.

        Each word is scored for the languages that use its script, or for all if none does. Spans
        follow the Viterbi path over the words, where switching language costs `switch_penalty`
        nats. Each span covers [`start`, `end`) in zero-based code points. `lang_pred` is the
        language with the most letters, with ties broken alphabetically. `score` is its fraction of
        the letters, weighted by span confidence.

        Texts that are null or have no letters get `und`, score 0 and no spans. The same applies to
        all texts if the model was fitted without labelled data.
        """
        input_text = lit("") if self.languages == [UNDETERMINED] else sanitize_text()
        return with_fields(
            docs,
            apply_batch_udf(
                lambda texts: self._labelled(texts, switch_penalty),
                input_text,
                f"lang_pred string, score double, spans {_SPANS_TYPE}",
                min(SLICE_BYTES, 8 * SLICE_BYTES // len(self.languages)),
            ),
        )

    def _word_scores(self, words: LetterRuns) -> np.ndarray:
        """Return log-likelihoods by language and word, relative to each word's best language."""
        word_starts = lengths_to_offsets(words.lengths + 1)[:-1]
        scores = self.scripts.take(words.scripts, axis=1)
        for buckets in words.grams():
            scores += np.add.reduceat(
                self.grams.take(buckets, axis=1), word_starts, axis=1
            )
        return (scores - scores.max(axis=0)).take(words.ids, axis=1)

    def _labelled(self, texts: pa.Array, switch_penalty: float) -> pa.Array:
        words = self.alphabet.runs(texts)
        scores = self._word_scores(words)
        path = viterbi_decode(scores, words.offsets, switch_penalty)

        boundaries = np.union1d(words.offsets, np.flatnonzero(np.diff(path)) + 1)
        first_word = boundaries[:-1]
        last_word = boundaries[1:] - 1
        span_langs = path[first_word]
        span_offsets = np.searchsorted(boundaries, words.offsets)
        span_scores = np.add.reduceat(scores, first_word, axis=1).astype(np.float64)
        confidence = 1 / np.exp(span_scores - span_scores.max(axis=0)).sum(axis=0)
        span_letters = np.add.reduceat(words.lengths[words.ids], first_word)

        shape = len(texts), len(self.languages)
        flat_indices = (
            np.repeat(np.arange(shape[0]) * shape[1], np.diff(span_offsets))
            + span_langs
        )
        letter_counts = np.bincount(flat_indices, span_letters, np.prod(shape)).reshape(
            shape
        )
        weighted_counts = np.bincount(
            flat_indices, span_letters * confidence, np.prod(shape)
        ).reshape(shape)
        top_lang = letter_counts.argmax(axis=1)
        total_letters = letter_counts.sum(axis=1)

        labels = pa.array([*self.languages, UNDETERMINED], pa.string())
        ends = words.starts[last_word] + words.lengths[words.ids[last_word]]
        spans = [words.starts[first_word], ends, labels.take(span_langs)]
        return pa.StructArray.from_arrays(
            [
                labels.take(np.where(total_letters > 0, top_lang, len(self.languages))),
                weighted_counts[np.arange(len(texts)), top_lang]
                / np.maximum(total_letters, 1),
                to_list_array(
                    span_offsets,
                    pa.StructArray.from_arrays(spans, ["start", "end", "lang"]),
                ),
            ],
            ["lang_pred", "score", "spans"],
        )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's Viterbi state, given scores by state and word and a switch penalty.

    Decoding is vectorized across texts. They are sorted by descending length and packed in
    time-major order, so the texts still active at each step always come first.
    """
    lengths = np.diff(offsets)
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(active_counts)
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_offsets[
        concat_ranges(np.zeros_like(lengths), lengths)
    ] + np.repeat(rank, lengths)
    trellis = np.empty_like(scores)
    trellis[:, packed_indices] = scores

    # Forward pass: scores are relative to the best path so far; switching floors them at -penalty.
    step_ranges = list(pairwise(step_offsets.tolist()))
    prev_scores = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, end in step_ranges:
        step_scores = trellis[:, start:end]
        step_scores += prev_scores[:, : end - start]
        step_scores -= np.maximum.reduce(step_scores)
        prev_scores = np.maximum(step_scores, -penalty)

    # The extra backpointer row is for texts that end at this step and so have no next state.
    states = np.arange(len(scores), dtype=np.int16)[:, None]
    best_state = trellis.argmax(axis=0).astype(np.int16)
    backpointers = np.vstack(
        [np.where(trellis >= -penalty, states, best_state), best_state]
    )
    path = np.empty(len(packed_indices), np.int16)
    positions = np.arange(len(packed_indices))
    state = np.full(len(lengths), len(scores))
    for start, end in reversed(step_ranges):
        state[: end - start] = path[start:end] = backpointers[
            state[: end - start], positions[start:end]
        ]
    return path[packed_indices]


def _count_features(
    batches: Iterator[pa.RecordBatch], alphabet: Alphabet
) -> Iterator[pa.RecordBatch]:
    """Count a partition's features by language: a slot per n-gram bucket, then one per script."""
    counts_by_lang = defaultdict(lambda: np.zeros(_BUCKETS + NUM_CLASSES))
    for docs in slice_batches(batches):
        for language in docs["lang"].unique():
            words = alphabet.runs(docs["text"].filter(pc.equal(docs["lang"], language)))
            counts = counts_by_lang[language.as_py()]
            word_freqs = np.bincount(words.ids)
            counts[_BUCKETS:] += np.bincount(
                words.scripts, word_freqs * words.lengths, NUM_CLASSES
            )
            word_freqs = np.repeat(word_freqs.astype(np.float64), words.lengths + 1)
            for buckets in words.grams():
                counts[:_BUCKETS] += np.bincount(buckets, word_freqs, _BUCKETS)
    for language, counts in counts_by_lang.items():
        slots = np.flatnonzero(counts)
        yield pa.record_batch(
            [pa.repeat(language, len(slots)), slots, counts[slots]],
            ["lang", "slot", "count"],
        )
