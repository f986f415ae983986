"""Tests for encoding and decoding against `sentencepiece`, and the prefix table against BPE."""

import hashlib
import os
import random
from itertools import pairwise, product
from pathlib import Path

import pytest
import sentencepiece

from optionledger.llm.pieces import DEFAULT_MODEL, PieceModel
from optionledger.llm.prefix_table import PrefixTable
from optionledger.llm.queries import token_digests
from tests.llm.corpus import make_documents, table, with_conflicting_columns
from tests.support import assert_same_rows, read_rows, collect_rows

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "\n",
        "\0",
        "a",
        "a",
        " a ",
        "<s>x</s><unk><0x41>",
        "\u2581a\u2581 b",
    ],
    *[
        "\ufb01 Ｆ e\u0301\ufffd",
        "🧿🧿 日本語の本",
        "if (x) {\r\n\t\treturn;\r\n}\r\n",
        "a" * 999,
    ],
    *[f"x{' ' * count}{end}" for count in range(40) for end in ("", "the", "\n")],
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="module")
def library():
    path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=str(path))


def apply_bpe_merges(text: str, ranks: dict[str, int]) -> list[str]:
    tokens = list(text)
    while ranks.keys() & (pairs := [a + b for a, b in pairwise(tokens)]):
        _, index = min(
            (ranks[pair], index) for index, pair in enumerate(pairs) if pair in ranks
        )
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


def assert_matches_library(spark, model, library, texts):
    docs = with_conflicting_columns(make_documents(spark, texts), "ids")
    encoded_df = docs.select("doc_id", model.encode().alias("ids"))
    expected = [library.encode(text or "") for text in texts]
    assert_same_rows(
        collect_rows(encoded_df.withColumn("text", model.decode())),
        [(doc_id, ids, library.decode(ids)) for doc_id, ids in enumerate(expected)],
    )


@pytest.mark.parametrize("seed", range(20))
def test_prefix_table_matches_bpe_with_tied_ranks_and_unreachable_pieces(seed):
    rng = random.Random(seed)
    ngrams = [
        "".join(letters)
        for size in (2, 3, 4, 5)
        for letters in product("ab", repeat=size)
    ]
    ranks = {piece: rng.randrange(8) for piece in ["a", "b", *rng.sample(ngrams, 35)]}
    prefix_table = PrefixTable(ranks)
    for _ in range(300):
        text = "".join(rng.choices("ab?", [10, 10, 1], k=rng.randrange(30)))
        assert prefix_table.split(text) == apply_bpe_merges(text, ranks)


def test_edge_case_texts(spark, model, library):
    assert_matches_library(spark, model, library, EDGE_CASE_TEXTS)


def test_full_vocabulary_and_random_piece_sequences(spark, model, library):
    rng, pieces = random.Random(1), list(model.ids)
    sequences = ["".join(rng.choices(pieces, k=20)) for _ in range(3000)]
    assert_matches_library(spark, model, library, ["\n".join(pieces), *sequences])


def test_very_long_texts_with_and_without_spaces(spark, model, library):
    unspaced_text = "".join(random.Random(2).choices("etaoin", k=200_000))
    assert_matches_library(
        spark, model, library, [unspaced_text, "Some more words. " * 300_000, "end"]
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no text"])
def test_empty_input(spark, model, library, texts):
    assert_matches_library(spark, model, library, texts)


def test_decoding_non_canonical_id_sequences_matches_library(spark, model, library):
    rng = random.Random(3)
    space_ids = [model.ids[" "], model.ids["  "], model.byte_ids[ord(" ")]]
    id_pool = [0, 1, 2, *space_ids] * 20 + list(range(3, 300))
    sequences = [rng.choices(id_pool, k=rng.randrange(7)) for _ in range(3000)]
    df = table(
        spark,
        "n int, ids array<int>",
        [*enumerate(sequences), (-1, None), (-2, [None, 264])],
    )
    assert_same_rows(
        collect_rows(df.select("n", model.decode())),
        [
            *enumerate(map(library.decode, sequences)),
            (-1, ""),
            (-2, library.decode([264])),
        ],
    )


def test_token_digests_match_library_on_sample_documents(spark, library, data_dir):
    def compute_digests(doc: dict) -> tuple:
        ids = library.encode(doc["text"] or "")
        texts = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    expected = map(compute_digests, read_rows(data_dir, "documents"))
    assert_same_rows(collect_rows(token_digests(spark, data_dir)), expected)
