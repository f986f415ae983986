"""Parallel reader for delimited files of any size in a landing folder.

Line breaks inside quoted fields normally make a file unsplittable, so one task must read all of it.
Here only small files are read that way. Large files are read by multiple tasks and split into
chunks of complete records, each equivalent to a small file with the same header and delimiter.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    left,
    lit,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from optionledger.functions import delimited
from optionledger.operators.joins import lookup
from optionledger.operators.ordering import SlicedWindow
from optionledger.sources.scratch import materialize

WHOLE_FILE_BYTES = 32 * 1024 * 1024
CHUNK_BYTES = 1024 * 1024
# Maximum record length in characters. A record must fit in one task, so longer ones raise an error.
LONGEST_RECORD = WHOLE_FILE_BYTES

_CHUNK_KEY = ("path", "block", "part")
_FILE_ORDERING = SlicedWindow(["path"], ["block", "part"])


def describe_files(spark: SparkSession, *paths: str) -> Row:
    """Return the `largest` file size and a `fingerprint` of all file paths, sizes and mtimes."""
    listing = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    return listing.agg(
        coalesce(F.max("length"), lit(0)).alias("largest"),
        bit_xor(xxhash64("path", "length", "modificationTime")).alias("fingerprint"),
    ).first()


def read_files(
    spark: SparkSession,
    path: str,
    delimiter: str | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read a file, folder or glob into rows of `path`, `body` and, if known, `delimiter`.

    Each body holds a header and complete records. The size parameters only affect chunking.
    """
    file_path = col("_metadata.file_path").alias("path")
    file_size = col("_metadata.file_size")
    delimiter_col = lit(delimiter).cast("string").alias("delimiter")
    whole_files = spark.read.text(path, wholetext=True).filter(
        file_size <= whole_file_bytes
    )
    small_files = whole_files.select(
        file_path, col("value").alias("body"), delimiter_col
    )
    if describe_files(spark, path).largest <= whole_file_bytes:
        return small_files

    lines = spark.read.text(path).filter(file_size > whole_file_bytes)
    block_lines = lines.select(
        file_path, col("_metadata.file_block_start").alias("block"), "value"
    )
    return small_files.unionByName(
        _reassemble_split_records(
            materialize(_chunk_lines(block_lines, piece_bytes)), delimiter
        )
    )


def _chunk_lines(lines: DataFrame, piece_bytes: int) -> DataFrame:
    """Concatenate lines into chunks without a shuffle.

    A chunk exceeds `piece_bytes` by less than one line. `leads` flags the first chunk in each
    block that contains a non-empty line.
    """

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_id, last_flagged_block = 0, None
        for batch in batches:
            paths, blocks, texts = batch.columns
            sizes = pc.binary_length(texts).to_numpy()
            boundaries = np.diff((np.cumsum(sizes) - sizes) // piece_bytes) | np.diff(
                blocks
            )
            boundaries |= pc.not_equal(paths[1:], paths[:-1]).to_numpy(
                zero_copy_only=False
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(boundaries) + 1, len(batch)]
            ):
                block_key = (paths[start], blocks[start])
                chunk_id = chunk_id + 1
                is_leading = bool(
                    block_key != last_flagged_block and sizes[start:end].max() > 1
                )
                last_flagged_block = block_key if is_leading else last_flagged_block
                text = pc.binary_join(
                    pa.ListArray.from_arrays([start, end], texts), b""
                )
                chunk = batch.slice(start, 1).set_column(2, "text", text)
                yield chunk.append_column("part", [chunk_id]).append_column(
                    "leads", [is_leading]
                )

    # Pass lines to Arrow as binary because they may not be valid UTF-8.
    terminated_line = concat("value", lit("\n")).cast("binary").alias("text")
    return (
        lines.select("path", "block", terminated_line)
        .mapInArrow(
            concat_lines,
            "path string, block long, text binary, part long, leads boolean",
        )
        .withColumn("text", col("text").cast("string"))
    )


def _reassemble_split_records(
    chunks: DataFrame, known_delimiter: str | None
) -> DataFrame:
    """Move the tail of each split record to the chunk where the record starts."""
    text = col("text")
    delimiter = col("delimiter")
    position = struct("block", "part")
    headers = materialize(
        chunks.filter("leads")
        .withColumn(
            "delimiter", coalesce(lit(known_delimiter), delimited.find_delimiter(text))
        )
        .withColumn("header", delimited.first_record(text, delimiter))
        .groupBy("path")
        .agg(
            F.min(struct(position.alias("header_at"), delimiter, "header")).alias(
                "first"
            )
        )
        .select("path", "first.*")
    )
    chunks = lookup(chunks, headers, ["path"], "inner")
    continuations = materialize(_find_continuation_chunks(chunks))
    tail = struct(position.alias("position"), left(text, "ending_length").alias("text"))
    tails = materialize(
        lookup(chunks, continuations, _CHUNK_KEY, "inner")
        .groupBy("path", "owner")
        .agg(array_join(sort_array(collect_list(tail))["text"], "").alias("ending"))
        .select("path", "owner.*", "ending")
    )
    header = when(position > col("header_at"), concat("header", lit("\n")))
    remaining_text = substr(text, coalesce("ending_length", lit(0)) + 1)
    boundary_adjustments = materialize(
        continuations.join(tails, list(_CHUNK_KEY), "full")
    )
    return lookup(chunks, boundary_adjustments, _CHUNK_KEY).select(
        "path", concat_ws("", header, remaining_text, "ending").alias("body"), delimiter
    )


def _find_continuation_chunks(chunks: DataFrame) -> DataFrame:
    """Return the chunks that start inside a quoted field.

    `ending_length` is the length of the continued record's text in the chunk, and `owner` is the
    chunk where that record starts.

    Each chunk is parsed from both initial quote states: outside and inside quotes. It either ends
    in the same state both ways, which resolves the state for the next chunk, or it preserves or
    toggles the state. A chunk's initial state is therefore the last resolved state with all later
    toggles applied. No quotes are open after the last chunk that can close them.
    """
    text = col("text")
    delimiter = col("delimiter")
    can_close = col("closes") == 1
    quote_prefixed = concat(lit('"'), text)
    stays_in_quotes = ~can_close | delimited.ends_inside_quotes(
        quote_prefixed, delimiter
    )

    def get_record_length(content: Column) -> Column:
        return F.length(
            when(can_close, delimited.first_record(content, delimiter)).otherwise(text)
        )

    transitions = chunks.withColumn(
        "closes", delimited.can_close_quotes(text).cast("int")
    ).select(
        *_CHUNK_KEY,
        "closes",
        (can_close & delimited.ends_inside_quotes(text, delimiter))
        .cast("int")
        .alias("from_outside"),
        stays_in_quotes.cast("int").alias("from_inside"),
        get_record_length(quote_prefixed).alias("if_last_closer"),
        get_record_length(concat(quote_prefixed, lit('"'))).alias("if_closer_follows"),
        F.length(text).alias("length"),
    )
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    toggle = (from_outside > from_inside).cast("int")

    window = _FILE_ORDERING
    rows = window.slice(materialize(transitions))
    rows = materialize(
        window.with_running_sums(rows, flips=toggle, closers=col("closes"))
    )
    resolved_state = when(from_outside == from_inside, from_outside + col("flips"))
    rows = window.with_previous(rows, "settled", resolved_state)
    can_close_later = col("closers") < col("closers_total")
    length = when(can_close_later, col("if_closer_follows")).otherwise(
        col("if_last_closer")
    )
    rows = materialize(rows.withColumn("ending_length", length))
    has_open_quote = (coalesce("settled", lit(0)) + col("flips") - toggle) % 2 == 1
    starts_in_quotes = has_open_quote & (can_close | can_close_later)
    starts_record = ~starts_in_quotes | (col("ending_length") < col("length"))
    start_chunk = when(starts_record, struct("block", "part"))
    rows = materialize(
        window.with_previous(rows, "owner", start_chunk).filter(starts_in_quotes)
    )

    tail_lengths = rows.groupBy("path", "owner").agg(
        F.sum("ending_length").alias("length")
    )
    if oversized := tail_lengths.filter(col("length") > LONGEST_RECORD).first():
        raise ValueError(
            f"A record in {oversized.path} has over {LONGEST_RECORD} characters"
        )
    return rows.select(*_CHUNK_KEY, "ending_length", "owner")
