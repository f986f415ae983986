"""Corpus-wide shingle statistics for finding near-duplicate candidates and their rarest shingles."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, sqrt

from optionledger.llm.batches import apply_batch_udf, slice_batches
from optionledger.llm.buckets import BucketShuffle, get_bucket_id, unpack_fields
from optionledger.llm.columns import sanitize_text
from optionledger.llm.tables import checkpoint_and_clean_shuffle, shuffle_partitions
from optionledger.llm.words import HASH_MULTIPLIER, shingle_sets

# Approximate number of shingles a task holds in memory while detecting duplicates.
_BUCKET_SHINGLES = 1_000_000
# Maximum number of packed rows per batch slice, each holding a few hundred shingles.
_FAN_OUT = 8192
_KNOWN_SHARED = 0


def summarize_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return the shingle set `size` and `digest` per `doc_id`. Equal sets have equal digests."""

    def summarize_batch(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        sizes = pa.array(map(len, sets), pa.int64())
        digests = pa.array(
            [hashlib.sha256(shingles).digest()[:16] for shingles in sets], pa.binary()
        )
        return pa.StructArray.from_arrays([sizes, digests], ["size", "digest"])

    summary = apply_batch_udf(
        summarize_batch, sanitize_text(), "size bigint, digest binary"
    )
    return docs.select("doc_id", summary.alias("summary")).select("doc_id", "summary.*")


def count_shared_shingles(
    docs: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return `shared`, an upper bound on how many of a document's shingles occur in other documents.

    This is the only step that shuffles every shingle, so shingles are packed by bucket and
    truncated to 32 bits, and the resulting counts are packed too. The bucket count scales with
    `total_shingles`, which keeps false positives at about one shingle in 4,000 for any corpus size.
    Documents with no shared shingles are omitted.
    """
    num_buckets = max(
        total_shingles // _BUCKET_SHINGLES, shuffle_partitions(docs.sparkSession)
    )
    buckets = BucketShuffle(num_buckets, _FAN_OUT)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in _generate_postings(batches, width):
            if len(postings):
                yield _pack_postings(postings, buckets)

    shingles = _select_texts(docs).mapInArrow(
        pack_batches, buckets.schema(keys="int", owners="bigint")
    )
    counts = buckets.gathered(shingles).applyInArrow(
        lambda rows: _count_shared_in_bucket(rows, buckets),
        buckets.schema(owners="bigint", counts="bigint"),
    )
    return buckets.gathered(counts).applyInArrow(
        _sum_by_owner, "doc_id bigint, shared bigint"
    )


def rank_shared_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return one row per document and `shingle`, for shingles that occur in multiple documents.

    `frequency` is the shingle's document frequency and `size` is the size of the document's set.
    With each set sorted by ascending frequency, `remaining` counts the shingles from this one to
    the end. `centrality` is highest for the set closest to the average of its near-duplicates.
    """
    postings = _select_texts(docs).mapInArrow(
        lambda batches: _generate_postings(batches, width),
        "doc_id bigint, size bigint, shingle bigint",
    )
    frequencies = postings.groupBy("shingle").agg(count("*").alias("frequency"))
    shared_shingles = checkpoint_and_clean_shuffle(
        frequencies.filter(col("frequency") > 1)
    )
    doc_window = Window.partitionBy("doc_id")
    frequency_desc_window = doc_window.orderBy(desc("frequency"), "shingle")
    return postings.join(shared_shingles, "shingle").select(
        "*",
        row_number().over(frequency_desc_window).cast("bigint").alias("remaining"),
        (F.sum("frequency").over(doc_window) / sqrt("size")).alias("centrality"),
    )


def _generate_postings(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches):
        sets = shingle_sets(docs["text"], width)
        sizes = np.fromiter(map(len, sets), np.int64)
        yield pa.record_batch(
            {
                "doc_id": np.repeat(docs["doc_id"].to_numpy(), sizes),
                "size": np.repeat(sizes, sizes),
                "shingle": np.concatenate(sets),
            }
        )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", sanitize_text().alias("text"))


def _pack_postings(postings: pa.RecordBatch, buckets: BucketShuffle) -> pa.RecordBatch:
    """Pack postings into one row per bucket, holding shingle keys and their document IDs.

    Two postings are enough to show that a shingle is shared. Any extra postings get a sentinel key
    and are bucketed by document ID, so very common shingles do not cause skew.
    """
    shingles = postings["shingle"].to_numpy()
    doc_ids = postings["doc_id"].to_numpy()
    keys = shingles.astype(np.int32)
    bucket_ids = (shingles >> 32) % buckets.count
    order = np.argsort(shingles)
    extra_idx = order[2:][shingles[order[2:]] == shingles[order[:-2]]]
    keys[extra_idx], bucket_ids[extra_idx] = _KNOWN_SHARED, _owner_bucket(
        doc_ids[extra_idx], buckets
    )
    [source_bucket] = _owner_bucket(doc_ids[:1], buckets)
    return buckets.packed(source_bucket, bucket_ids, keys=keys, owners=doc_ids)


def _count_shared_in_bucket(rows: pa.Table, buckets: BucketShuffle) -> pa.Table:
    """Count each document's shared keys in a bucket and rebucket the counts by document ID."""
    keys, doc_ids = unpack_fields(rows, "keys", "owners")
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_shared = (counts[inverse] > 1) | (keys == _KNOWN_SHARED)
    doc_ids, counts = np.unique(doc_ids[is_shared], return_counts=True)
    target_buckets = _owner_bucket(doc_ids, buckets)
    return pa.table(
        buckets.packed(
            get_bucket_id(rows), target_buckets, owners=doc_ids, counts=counts
        )
    )


def _sum_by_owner(rows: pa.Table) -> pa.Table:
    doc_ids, counts = unpack_fields(rows, "owners", "counts")
    doc_ids, inverse = np.unique(doc_ids, return_inverse=True)
    return pa.table(
        {"doc_id": doc_ids, "shared": np.bincount(inverse, counts).astype(np.int64)}
    )


def _owner_bucket(doc_ids: np.ndarray, buckets: BucketShuffle) -> np.ndarray:
    """Hash document IDs to buckets so that patterns in the IDs do not cause skew."""
    return (doc_ids.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(32)).view(
        np.int64
    ) % buckets.count
