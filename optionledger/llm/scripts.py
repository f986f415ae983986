"""Segment texts into single-script letter runs and hash their character n-grams."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from optionledger.llm.batches import lengths_to_offsets

# Recognised Unicode scripts. Letters from all other scripts share a single catch-all class.
SCRIPTS = (
    "Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han "
    "Hangul Hebrew Hiragana Kannada Katakana Khmer Lao Latin Malayalam Myanmar Oriya Sinhala "
    "Tamil Telugu Thaana Thai Tibetan"
).split()

# Code point classes: 0 for non-letters, 1 for other scripts, and 2 onwards for `SCRIPTS`.
NUM_CLASSES = len(SCRIPTS) + 2
_MARK_CLASS = NUM_CLASSES

NGRAM_HASH_BITS = 16
_MAX_NGRAM_LENGTH = 3
# 2**32 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LetterRuns:
    """Dictionary-encoded words for a batch. Text `i` spans words `offsets[i]` to `offsets[i + 1]`.

    `ids` and `starts` hold each word's dictionary index and its start position within its text.
    `lengths` and `scripts` have one entry per distinct word, and `letters` holds the lowercased
    code points of those distinct words.
    """

    offsets: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray

    def grams(self) -> Iterator[np.ndarray]:
        """Yield hash buckets for each n-gram size from 2, with `length + 1` per distinct word.

        One n-gram ends at each letter and at the trailing separator. None extends past a separator.
        """
        code_points = np.insert(self.letters, np.cumsum(self.lengths), 0)
        hashes = code_points
        for _ in range(1, _MAX_NGRAM_LENGTH):
            prev_hashes = np.roll(np.where(code_points == 0, 0, hashes), 1)
            hashes = (
                (prev_hashes ^ prev_hashes >> np.uint32(15)) * _HASH_MULTIPLIER
                + code_points
            ) * _HASH_MULTIPLIER
            yield hashes >> np.uint32(32 - NGRAM_HASH_BITS)


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables for each code point's class and each letter's lowercase form."""

    classes: np.ndarray
    lower: np.ndarray

    def runs(self, texts: pa.Array) -> LetterRuns:
        """Split non-null texts into letter runs. Combining marks attach to the preceding letter."""
        code_points = np.frombuffer(
            " ".join(["", *texts.tolist(), ""]).encode("utf-32-le"), "<u4"
        )
        text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
        classes = self.classes.take(code_points)
        mark_indices = np.flatnonzero(classes == _MARK_CLASS)
        mark_starts = np.maximum.accumulate(
            np.where(np.diff(mark_indices, prepend=-1) > 1, mark_indices, 0)
        )
        classes[mark_indices] = classes[mark_starts - 1]

        boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        is_word_start = classes[boundaries[:-1]] > 0
        starts = boundaries[:-1][is_word_start]
        lengths = np.diff(boundaries)[is_word_start]
        letters = self.lower.take(code_points[classes > 0])
        buffers = [
            None,
            *map(
                pa.py_buffer, (lengths_to_offsets(lengths) * letters.itemsize, letters)
            ),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()

        ids = words.indices.to_numpy()
        offsets = np.searchsorted(starts, text_starts)
        occurrence_by_id = np.empty(len(words.dictionary), np.int64)
        occurrence_by_id[ids] = np.arange(len(ids))
        return LetterRuns(
            offsets,
            ids,
            starts - np.repeat(text_starts[:-1], np.diff(offsets)),
            lengths[occurrence_by_id],
            classes[starts[occurrence_by_id]],
            np.frombuffer(
                words.dictionary.buffers()[2] or b"",
                np.uint32,
                lengths[occurrence_by_id].sum(),
            ),
        )


def unicode_alphabet() -> Alphabet:
    """Build the `Alphabet` lookup tables from Unicode script properties."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.zeros(len(code_points), np.uint8)
    patterns = [
        r"\p{L}+",
        *(rf"[\p{{Script={name}}}&&\p{{L}}]+" for name in SCRIPTS),
        r"\p{M}+",
    ]
    for class_id, pattern in enumerate(patterns, start=1):
        for match in regex.finditer(pattern, all_chars, regex.V1):
            classes[match.start() : match.end()] = class_id
    for match in regex.finditer(r"[\p{Lu}\p{Lt}]", all_chars):
        code_points[match.start()] = ord(match[0].lower()[0])
    return Alphabet(classes, code_points)
