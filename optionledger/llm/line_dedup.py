"""Corpus-wide deduplication of repeated line sequences."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    inline,
    isnotnull,
    lag,
    lit,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from optionledger.llm.columns import let, positions
from optionledger.llm.tables import checkpoint_and_clean_shuffle
from optionledger.operators.joins import lookup


def find_repeated_spans(docs: DataFrame, window: int = 3) -> DataFrame:
    """Return the duplicate spans to remove: `doc_id` and 1-based `first_line` and `last_line`.

    Sliding windows of `window` non-blank lines are compared by a 128-bit hash of the trimmed lines.
    The first occurrence, ordered by `doc_id` and then line number, is kept; all others are
    duplicates, even within the same document. Overlapping or adjacent duplicates merge into one
    span, including the blank lines between them. Rows with a null id, null text or too few lines
    produce no windows.
    """
    if window < 1:
        raise ValueError("A window needs at least one line")
    # Hashing scans every text, so checkpoint the result for reuse on both sides of the join.
    windows = checkpoint_and_clean_shuffle(
        docs.filter(isnotnull("doc_id")).select(
            "doc_id", inline(_hash_line_windows(split("text", "\n"), window))
        )
    )
    location = struct("doc_id", "position")
    hash_stats = windows.groupBy("hash").agg(
        F.min(location).alias("first"), count("*").alias("copies")
    )
    duplicates = lookup(
        windows, hash_stats.filter("copies > 1"), ["hash"], "inner"
    ).filter(location != col("first"))

    window_spec = Window.partitionBy("doc_id").orderBy("position")
    starts_new_span = col("position") - lag("position").over(window_spec) > window
    return (
        duplicates.withColumn("opens", starts_new_span)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("doc_id", "span")
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
        )
        .drop("span")
    )


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove duplicate spans from `text`, and add `removed_spans` and `removed_lines`.

    Spans come from `find_repeated_spans`. No rows are dropped. Texts without duplicate spans,
    including nulls, are unchanged, and fully duplicated texts become empty. The two new columns
    replace any of the same name; all others pass through.
    """
    spans = (
        find_repeated_spans(docs, window)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("first_line", "last_line"))))
        .toDF("doc_id", "removed_spans")
    )
    removed = col("removed_spans")
    text = when(removed.isNull(), col("text")).otherwise(
        _remove_spans(col("text"), removed)
    )
    removed = coalesce(removed, array())
    line_count = aggregate(
        removed, lit(0), lambda acc, span: acc + span.last_line - span.first_line + 1
    )
    return (
        docs.drop("removed_spans")
        .join(spans, "doc_id", "left")
        .withColumns(
            {"text": text, "removed_spans": removed, "removed_lines": line_count}
        )
    )


def _hash_line_windows(lines: Column, window: int) -> Column:
    """Return each sliding window's `position`, first and last line numbers, and `hash`."""
    numbered_lines = transform(
        lines,
        lambda line, index: struct(
            (index + 1).alias("number"), btrim(line, lit(" \t\v\f\r")).alias("line")
        ),
    )

    def hash_window(position: Column, window_lines: Column) -> Column:
        digest = unhex(sha2(array_join(window_lines["line"], "\n"), 256))
        return struct(
            position.alias("position"),
            window_lines[0]["number"].alias("first_line"),
            window_lines[window - 1]["number"].alias("last_line"),
            substring(digest, 1, 16).alias("hash"),
        )

    return let(
        F.filter(numbered_lines, lambda entry: entry["line"] != ""),
        lambda non_blank_lines: transform(
            positions(array_size(non_blank_lines) - window + 1),
            lambda position: hash_window(
                position, F.slice(non_blank_lines, position, window)
            ),
        ),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return `text` without the lines in `spans`, which must be sorted."""

    def slice_retained_lines(lines: Column) -> Column:
        prev_ends = array_prepend(spans["last_line"], 0)
        next_starts = array_append(spans["first_line"], array_size(lines) + 1)
        return zip_with(
            prev_ends,
            next_starts,
            lambda low, high: F.slice(lines, low + 1, high - low - 1),
        )

    return array_join(flatten(let(split(text, "\n"), slice_retained_lines)), "\n")
