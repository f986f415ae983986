"""Word tokenization and shingling for batches of texts, using flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from optionledger.llm.batches import lengths_to_offsets, concat_ranges

# Fibonacci hashing constant (2**64 / golden ratio): an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text `i` is `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def bags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return bag-of-words arrays (text index, word ID, count), ordered by text."""
        lengths = np.diff(self.offsets)
        vocab_size = max(len(self.vocabulary), 1)
        keys = np.repeat(np.arange(len(lengths)) * vocab_size, lengths) + self.ids
        keys, counts = np.unique(keys, return_counts=True)
        return *np.divmod(keys, vocab_size), counts


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts on ASCII whitespace (space, and tab through carriage return)."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    offsets = parts.offsets.to_numpy()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_nonempty).dictionary_encode()
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_nonempty), offsets)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes, ignoring ASCII case.

    A text with fewer than `width` words forms a single shingle. A text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)

    # Zero-pad each text so that a short text still produces one full-width shingle.
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words.hashes()[words.ids]
    shingles = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        shingles ^= shingles >> np.uint64(32)
        shingles *= HASH_MULTIPLIER
        shingles += padded[offset : offset + len(shingles)]

    counts = np.maximum(lengths - width + 1, lengths > 0)
    return [
        _deduplicate_sorted(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


def _deduplicate_sorted(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes.view(np.int64))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
