"""Exact deduplication using polynomial fingerprints, verified by comparing chunks."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    length,
    lit,
    octet_length,
    posexplode,
    replace,
    struct,
    substring,
    transform,
)

from optionledger.llm.batches import apply_batch_udf, to_list_array
from optionledger.llm.columns import let, positions
from optionledger.llm.tables import checkpoint_and_clean_shuffle
from optionledger.operators.joins import lookup


def remove_white_space(text: Column | str = "text") -> Column:
    """Remove ASCII whitespace (space and tab through carriage return), treating null as empty."""
    non_null_text = coalesce(text, lit(""))
    return reduce(
        lambda acc, char: replace(acc, lit(char)), " \t\n\v\f\r", non_null_text
    )


@dataclass(frozen=True)
class Fingerprint:
    """Polynomial hash of a text: the sum of `byte[i] * base ** i` modulo each prime.

    Each chunk is hashed independently and multiplied by `base ** offset`. The fingerprint is the
    sum over all chunks, so it does not depend on partitioning or chunk size.
    """

    chunk_bytes: int = 1 << 16
    primes: tuple[int, ...] = (2_147_483_647, 2_147_483_629)
    base: int = 1_103_515_245

    def __post_init__(self):
        if not 0 < self.chunk_bytes <= 1 << 24 or max(self.primes) >= 1 << 31:
            raise ValueError(
                "Chunks of over 16 MiB or primes of over 31 bits would overflow"
            )

    def chunks(self, docs: DataFrame) -> DataFrame:
        """Explode normalized `text` into (`chunk`, `bytes`) rows, at least one per document."""
        size = self.chunk_bytes

        def split_chunks(data: Column) -> Column:
            chunk_numbers = positions(greatest(ceil(length(data) / size), lit(1)))
            return transform(
                chunk_numbers, lambda n: substring(data, (n - 1) * size + 1, size)
            )

        exploded_chunks = posexplode(
            let(remove_white_space().cast("binary"), split_chunks)
        )
        return docs.select(
            *docs.drop("text").columns, exploded_chunks.alias("chunk", "bytes")
        )

    def of(self, docs: DataFrame) -> DataFrame:
        """Replace `text` with a `fingerprint` struct: normalized length and one hash per prime."""
        is_large = coalesce(octet_length("text"), lit(0)) > self.chunk_bytes
        large_doc_chunks = self.chunks(docs.filter(is_large)).repartition(
            "doc_id", "chunk"
        )
        chunks = self.chunks(docs.filter(~is_large)).unionByName(large_doc_chunks)
        terms = apply_batch_udf(self._terms, struct("chunk", "bytes"), "array<bigint>")
        keys = docs.drop("text").columns
        sums = [
            F.sum(col("terms")[index]) % prime
            for index, prime in enumerate(self.primes)
        ]
        return (
            chunks.select(
                *keys, "chunk", length("bytes").alias("length"), terms.alias("terms")
            )
            .repartition("doc_id")
            .distinct()
            .groupBy(*keys)
            .agg(struct(F.sum("length"), *sums).alias("fingerprint"))
        )

    def _terms(self, chunks: pa.StructArray) -> pa.Array:
        primes = np.array(self.primes)
        powers = np.ones((len(primes), 1), np.int64)
        while (n_powers := powers.shape[1]) < self.chunk_bytes:
            powers = np.hstack(
                [powers, powers * self._power(n_powers)[:, None] % primes[:, None]]
            )

        chunk_ids, inverse = np.unique(
            chunks.field("chunk").to_numpy(), return_inverse=True
        )
        shifts = np.array(
            [self._power(int(chunk_id) * self.chunk_bytes) for chunk_id in chunk_ids]
        )
        buffers = (
            np.frombuffer(data, np.uint8) for data in chunks.field("bytes").to_pylist()
        )
        hashes = (
            np.array([powers[:, : len(buffer)] @ buffer for buffer in buffers]) % primes
        )
        terms = hashes * shifts[inverse] % primes
        return to_list_array(np.arange(len(chunks) + 1) * len(primes), terms.ravel())

    def _power(self, exponent: int) -> np.ndarray:
        return np.array([pow(self.base, exponent, prime) for prime in self.primes])


def find_exact_duplicates(
    docs: DataFrame, fingerprint: Fingerprint = Fingerprint()
) -> DataFrame:
    """Group exact duplicates, returning `keep_id`, `group_size` and `kept` for each `doc_id`.

    Texts are compared after `remove_white_space`, so null, empty and blank texts form one group.
    A group's canonical document has the most code points, with ties broken by the smallest id.
    To rule out hash collisions, each text is compared with its canonical candidate and mismatches
    are regrouped. Duplicate rows count once. Rows with a null id and columns other than `doc_id`
    and `text` are ignored.
    """
    docs = docs.filter(isnotnull("doc_id")).select("doc_id", "text")
    negated_length = -coalesce(length("text"), lit(0))
    pending = checkpoint_and_clean_shuffle(
        fingerprint.of(docs.withColumn("shortness", negated_length))
    )

    confirmed: list[DataFrame] = []
    while not confirmed or not pending.isEmpty():
        keep_id = F.min(struct("shortness", "doc_id"))["doc_id"]
        groups = pending.groupBy("fingerprint").agg(
            keep_id.alias("keep_id"), count("*").alias("n")
        )
        candidates = checkpoint_and_clean_shuffle(
            lookup(pending, groups, ["fingerprint"])
        )
        collisions = _find_hash_collisions(
            docs, candidates.filter("n > 1"), fingerprint
        )
        pending = checkpoint_and_clean_shuffle(
            pending.join(collisions, "doc_id", "semi")
        )
        confirmed.append(
            candidates.join(pending, "doc_id", "anti").select("doc_id", "keep_id")
        )

    members = reduce(lambda acc, df: acc.union(df), confirmed)
    group_sizes = members.groupBy("keep_id").agg(count("*").alias("group_size"))
    return lookup(members, group_sizes, ["keep_id"]).withColumn(
        "kept", expr("doc_id = keep_id")
    )


def _find_hash_collisions(
    docs: DataFrame, candidates: DataFrame, fingerprint: Fingerprint
) -> DataFrame:
    """Return ids whose text differs from the canonical text, comparing one chunk pair at a time."""
    chunks = checkpoint_and_clean_shuffle(
        fingerprint.chunks(docs.join(candidates.select("doc_id", "keep_id"), "doc_id"))
    )
    canonical_chunks = chunks.filter("doc_id = keep_id").select(
        "keep_id", "chunk", col("bytes").alias("original")
    )
    return (
        chunks.filter("doc_id != keep_id")
        .join(canonical_chunks, ["keep_id", "chunk"])
        .filter("bytes != original")
        .select("doc_id")
    )
