"""Tests for each corpus pipeline stage and for the end-to-end run from documents to token IDs."""

import random
from collections import Counter

import pytest

from corpus_pipeline import COLUMNS, STAGES, run
from optionledger.llm.tables import (
    SCHEMAS,
    read_corpus_table,
    checkpoint_and_clean_shuffle,
)
from tests.llm.corpus import (
    random_low_quality_text,
    random_prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows

CLEAN, JUNK = range(200), range(200, 260)
COPY, NEAR_COPY, WITH_PASSAGE = 300, 301, 302


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    rng = random.Random(1)
    base_texts = {doc_id: random_prose(rng, rng.randint(4, 9)) for doc_id in CLEAN}
    base_texts |= {doc_id: random_low_quality_text(rng) for doc_id in JUNK}
    rewrapped = (
        base_texts[1].replace(".\n", ". ", 1).replace("\n", "\n\t").replace(" ", "  ")
    )
    return base_texts | {
        COPY: base_texts[0],
        NEAR_COPY: f"{rewrapped} Tano.",
        WITH_PASSAGE: f"{base_texts[2]}\n{random_prose(rng, 3)}",
    }


@pytest.fixture(scope="module")
def corpus_dir(spark, texts, tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (n, text, "xx", f"site{n % 8 > 0}", len(text)) for n, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id in CLEAN), 0) for doc_id in [*CLEAN, *JUNK]],
    )


def test_each_stage_removes_only_targeted_content(spark, corpus_dir, texts):
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    stage_outputs = []
    for _, stage in STAGES[:-1]:
        docs_df = checkpoint_and_clean_shuffle(stage(spark, docs_df, corpus_dir))
        assert (
            docs_df.columns == list(COLUMNS)
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        stage_outputs.append(dict(collect_rows(docs_df.select("doc_id", "text"))))
    quality_filtered, line_deduped, near_deduped, mixed = stage_outputs
    assert quality_filtered.keys() == texts.keys() - set(JUNK)
    assert quality_filtered.keys() - line_deduped.keys() == {COPY}
    assert dict(line_deduped.items() - quality_filtered.items()) == {
        WITH_PASSAGE: texts[WITH_PASSAGE].removeprefix(f"{texts[2]}\n")
    }
    assert line_deduped.keys() - near_deduped.keys() == {NEAR_COPY}
    assert mixed.items() < near_deduped.items() and 80 < len(mixed) < 120

    encoded_df = run(spark, corpus_dir)
    assert_same_rows(
        collect_rows(encoded_df.select("doc_id", "lossless")),
        [(n, True) for n in mixed],
    )


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=dict(STAGES))
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, stage
):
    long_text = random_prose(random.Random(2), 20_000)
    rows = [
        (1, None, None, None, None),
        (2, "", "", "", 0),
        (3, long_text, "xx", None, len(long_text)),
    ]
    rows += [(4, "same row", "xx", "site", 8)] * 2 + [(None, "no id", "xx", "site", 5)]
    docs_df = table(spark, SCHEMAS["documents"], rows)
    docs_df = with_conflicting_columns(
        docs_df, "predicted", "removed_lines", "component_id", "sampled", "ids"
    )
    id_counts = Counter(
        doc_id
        for doc_id, *_ in collect_rows(stage(spark, docs_df, write_corpus(tmp_path)))
    )
    assert id_counts.pop(None, 0) == (
        name not in ("ngram_jaccard_join", "source_mixing")
    )
    if name == "source_mixing":
        assert id_counts[1] == id_counts[2] == 1 and id_counts[4] in (0, 2)
    else:
        assert id_counts == {1: 1, 2: 1, 3: 1, 4: 2}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert collect_rows(run(spark, write_corpus(tmp_path))) == []
