"""Tokenize and detokenize columns with a SentencePiece byte-pair encoding (BPE) model."""

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce

from optionledger.llm.batches import (
    apply_batch_udf,
    to_list_array,
    lengths_to_offsets,
    slice_batches,
    apply_iterator_udf,
)
from optionledger.llm.columns import sanitize_text
from optionledger.llm.prefix_table import PrefixTable

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_REMEMBERED_WORDS = 1 << 18
_LONGEST_REMEMBERED = 64
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with the whitespace marker (U+2581) replaced by plain spaces."""

    ids: dict[str, int]
    ranks: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]

    @classmethod
    def load(cls, path: str | Path | None = None) -> Self:
        """Load a model file, by default `DEFAULT_MODEL` in `$TOKENIZER_DIR`.

        Executors do not need the file. The model must use BPE with byte fallback, no normalization
        and a dummy prefix space. The `sentencepiece` package is only used to read the file and
        validate these requirements.
        """
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        ids, surfaces = {}, []
        for token_id in range(len(processor)):
            if processor.is_byte(token_id):
                surfaces.append(bytes([byte_ids.index(token_id)]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                ids[
                    piece := processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
                ] = token_id
                surfaces.append(piece.encode())
        model = cls(
            ids,
            {piece: -processor.get_score(ids[piece]) for piece in ids},
            byte_ids,
            surfaces,
        )

        sample_text = "  \N{LATIN SMALL LIGATURE FI}\tA\0" + "".join(list(ids)[::64])
        encoded = next(model._encoded([pa.array([sample_text])]))[0].as_py()
        if set("".join(ids)) - ids.keys() or encoded != processor.encode(sample_text):
            raise ValueError(
                f"{path} is not a plain byte-pair model with byte fallback"
            )
        return model

    def encode(self, text: Column | str = "text") -> Column:
        """Encode the full text as token IDs, without BOS or EOS tokens.

        Null or empty text yields an empty array. Control strings such as `<s>` are treated as
        ordinary text.
        """
        return apply_iterator_udf(self._encoded, sanitize_text(text), "array<int>")

    def decode(self, ids: Column | str = "ids") -> Column:
        """Decode token IDs to text, skipping null and control IDs. A null array is treated as empty.

        Each invalid UTF-8 byte becomes U+FFFD. An out-of-vocabulary ID raises an error.
        Decoding inverts encoding, except that the whitespace marker U+2581 becomes a space.
        """
        return apply_batch_udf(
            self._decoded, coalesce(ids, array().cast("array<int>")), "string"
        )

    def round_trip(self, text: Column | str = "text") -> Column:
        """Return a struct of token `ids` and their `decoded` text, using a single Python worker."""

        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in self._encoded(batches):
                yield pa.StructArray.from_arrays(
                    [ids, self._decoded(ids)], ["ids", "decoded"]
                )

        return apply_iterator_udf(
            encode_and_decode, sanitize_text(text), "ids array<int>, decoded string"
        )

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Encode batches of text. Pieces never span words, so each distinct word is tokenized once."""
        table = PrefixTable(self.ranks)
        boundaries = _build_boundary_table(self.ids)
        packed_ids = {
            piece: np.int32(token_id).tobytes() for piece, token_id in self.ids.items()
        }
        byte_ids = np.array(self.byte_ids, np.int32)

        def encode_word(word: str) -> bytes:
            pieces = table.split(word)
            return b"".join(
                [
                    packed_ids.get(p) or byte_ids[list(p.encode())].tobytes()
                    for p in pieces
                ]
            )

        encode_word_cached = lru_cache(_REMEMBERED_WORDS)(encode_word)
        for texts in slice_batches(batches):
            words, text_offsets = _pretokenize(texts, boundaries)
            encoded = [
                (
                    encode_word_cached(word)
                    if len(word) <= _LONGEST_REMEMBERED
                    else encode_word(word)
                )
                for word in words.dictionary.to_numpy(zero_copy_only=False)
            ]
            offsets = lengths_to_offsets(
                np.fromiter(map(len, encoded), np.int64) // byte_ids.itemsize
            )
            ids_by_word = to_list_array(
                offsets, np.frombuffer(b"".join(encoded), np.int32)
            ).take(words.indices)
            yield to_list_array(
                ids_by_word.offsets.to_numpy()[text_offsets], ids_by_word.values
            )

    def _decoded(self, rows: pa.ListArray) -> pa.Array:
        """Decode each segment between control IDs separately, as no character spans a control ID."""
        ids = rows.flatten()
        row_offsets = lengths_to_offsets(rows.value_lengths().to_numpy())
        surfaces = pa.array(self.surfaces, pa.binary()).take(ids).fill_null(b"")
        empty_indices = np.flatnonzero(pc.binary_length(surfaces).to_numpy() == 0)
        boundaries = np.union1d(row_offsets, empty_indices + 1)
        segments = [
            _decode_utf8(data)
            for data in pc.binary_join(
                to_list_array(boundaries, surfaces), b""
            ).tolist()
        ]
        first_ids = ids.take(boundaries[:-1]).tolist()
        regular_ids = set(self.ids.values())
        texts = []
        for start, end in pairwise(np.searchsorted(boundaries, row_offsets)):
            # Strip the dummy prefix space added by encoding, but only if it is part of a regular piece.
            first_id = next(
                (first_ids[i] for i in range(start, end) if segments[i]), None
            )
            texts.append(
                "".join(segments[start:end]).removeprefix(
                    " " if first_id in regular_ids else ""
                )
            )
        return pa.array(texts, pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )


def _build_boundary_table(pieces: Iterable[str]) -> np.ndarray:
    """Flag the byte pairs that are safe to split: at a character boundary and not in any piece."""
    boundaries = np.ones((256, 256), bool)
    boundaries[:, _CONTINUATION_BYTES] = False
    for first, second in {
        pair for piece in pieces for pair in pairwise(piece.encode())
    }:
        boundaries[first, second] = False
    return boundaries


def _pretokenize(
    texts: pa.Array, boundaries: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at boundaries, returning the pre-tokens (mostly words) and per-text offsets."""
    prefixed = [
        (text and f" {text}").replace(_SPACE_MARK, " ").encode()
        for text in texts.tolist()
    ]
    data = b"".join(prefixed)
    text_starts = lengths_to_offsets(np.fromiter(map(len, prefixed), np.int64))
    byte_values = np.frombuffer(data, np.uint8)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = boundaries[byte_values[:-1], byte_values[1:]]
    is_word_start[text_starts] = True
    starts = np.flatnonzero(is_word_start)
    words = pa.LargeStringArray.from_buffers(
        len(starts) - 1, *map(pa.py_buffer, (starts, data))
    )
    return words.dictionary_encode(), np.searchsorted(starts, text_starts)
