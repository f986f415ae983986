"""Tests for line deduplication against a single-pass reference that tracks seen windows in a set."""

import random

import pytest

from optionledger.llm.line_dedup import remove_repeated_lines, find_repeated_spans
from optionledger.llm.queries import texts_without_repeated_lines
from tests.llm.corpus import make_documents, table, with_conflicting_columns
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_same_rows,
    explain_plan,
    read_rows,
    collect_rows,
    settings,
)


def reference_line_dedup(docs: list[tuple], window_size: int = 3) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(docs):
        lines = (text or "").split("\n")
        non_blank = [i for i, line in enumerate(lines) if line.encode().strip()]
        duplicate_positions = set()
        for start in range(len(non_blank) - window_size + 1):
            key = tuple(
                lines[i].encode().strip()
                for i in non_blank[start : start + window_size]
            )
            duplicate_positions |= set(
                range(start, start + window_size) if key in seen else ()
            )
            seen.add(key)
        removed = {non_blank[pos] for pos in duplicate_positions}
        removed |= {
            i
            for pos in duplicate_positions
            if pos + 1 in duplicate_positions
            for i in range(non_blank[pos], non_blank[pos + 1])
        }
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        result.append((doc_id, deduped_text if removed else text, len(removed)))
    return result


def run_line_dedup(docs_df, window_size: int = 3) -> list[tuple]:
    return collect_rows(
        remove_repeated_lines(docs_df, window_size).select(
            "doc_id", "text", "removed_lines"
        )
    )


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\n\n b\r\nc\nd\ny\na\nb\nz\nb\nc\nd\n",
        "a\nb\nc",
        "a\nb",
        None,
        "",
    ]
    docs_df = make_documents(spark, texts)
    assert_same_rows(
        collect_rows(find_repeated_spans(docs_df)), [(1, 2, 6), (1, 11, 13), (2, 1, 3)]
    )
    assert_same_rows(
        run_line_dedup(docs_df),
        [
            (1, "x\ny\na\nb\nz\n", 8),
            (2, "", 3),
            *[(n, texts[n], 0) for n in (0, 3, 4, 5)],
        ],
    )


@pytest.mark.parametrize("window", [1, 3, 4])
def test_random_texts_match_reference_with_large_data_config(spark, window):
    rng = random.Random(window)
    lines = ["a", "b", "c", "d", "e", "é", " a", "", " \t", "a b"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(200)]
    with settings(spark, LARGE_DATA_CONFIG):
        result = run_line_dedup(make_documents(spark, texts), window)
    assert_same_rows(result, reference_line_dedup(list(enumerate(texts)), window))


def test_handles_long_text_with_many_repeated_spans(spark):
    texts = ["".join(f"line {i}\nhead\nof\npage\n" for i in range(50_000))]
    assert run_line_dedup(make_documents(spark, texts)) == reference_line_dedup(
        list(enumerate(texts))
    )


def test_duplicate_rows_count_as_one_occurrence_and_other_columns_pass_through(spark):
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "a\nb\nc\nd"),
        (2, "a\nb\nc\nd"),
        (None, "a\nb\nc"),
    ]
    docs_df = table(spark, "doc_id bigint, text string", rows)
    result_df = remove_repeated_lines(
        with_conflicting_columns(docs_df, "hash", "removed_spans", "removed_lines")
    )
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "text", "removed_lines", "hash")),
        [(1, "a\nb\nc", 0, "clash"), (2, "d", 3, "clash")] * 2
        + [(None, "a\nb\nc", 0, "clash")],
    )


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(make_documents(spark, [])) == []


def test_sample_documents_match_reference_without_python_udfs(spark, data_dir):
    result_df = texts_without_repeated_lines(spark, data_dir).drop("removed_spans")
    docs = [(doc["doc_id"], doc["text"]) for doc in read_rows(data_dir, "documents")]
    assert_same_rows(collect_rows(result_df), reference_line_dedup(docs))
    assert "Python" not in explain_plan(result_df)
