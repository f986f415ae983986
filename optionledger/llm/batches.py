"""Helpers for running NumPy and Arrow code on size-limited batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 4 << 20

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def slice_batches(batches: Iterable[Rows], limit: int = SLICE_BYTES) -> Iterator[Rows]:
    """Split batches into slices of at most `limit` bytes. An oversized row gets its own slice."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > limit:
            mid = len(batch) // 2
            yield from slice_batches((batch[:mid], batch[mid:]), limit)
        elif len(batch):
            yield batch


def apply_iterator_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    column: Column,
    return_type: str,
) -> Column:
    """Apply `func` as an iterator Arrow UDF over each task's batches of `column`, in order."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(batches)

    # Mark the UDF nondeterministic so that Spark doesn't inline it into every use of its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(column)


def apply_batch_udf(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to one size-limited slice of `column` at a time."""
    return apply_iterator_udf(
        lambda batches: map(func, slice_batches(batches, limit)), column, return_type
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
