"""Shuffling of many small entries, packed into arrays to avoid per-row overhead."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from optionledger.llm.batches import to_list_array
from optionledger.llm.tables import shuffle_partitions


@dataclass(frozen=True)
class BucketShuffle:
    """Shuffles entries into `count` buckets, using at most `fan_out` rows per mapper.

    With one row per bucket, rows would hold fewer entries as the bucket count grows. Above
    `fan_out` buckets, adjacent buckets are therefore grouped, `_district` per group. A mapper sends
    all entries for a group to one intermediate bucket in it, which merges entries from many mappers
    and forwards them. This costs a second shuffle, but keeps rows densely packed for up to
    `fan_out` squared buckets.
    """

    count: int
    fan_out: int

    @property
    def _district(self) -> int:
        return math.ceil(self.count / self.fan_out)

    def schema(self, **types: str) -> str:
        """Return the DDL schema of the `packed` rows for the given field types."""
        types |= {"places": "int"} if self._district > 1 else {}
        return ", ".join(
            ["bucket int", *(f"{name} array<{dtype}>" for name, dtype in types.items())]
        )

    def packed(
        self, mapper_id: int, bucket: np.ndarray, **fields: np.ndarray
    ) -> pa.RecordBatch:
        """Pack entries into rows routed by `bucket`. Vary `mapper_id` widely to avoid skew."""
        if self._district == 1:
            return _pack_by_bucket(bucket, **fields)
        offsets_in_group = (bucket % self._district).astype(np.int32)
        return _pack_by_bucket(
            bucket - offsets_in_group + mapper_id % self._district,
            **fields,
            places=offsets_in_group,
        )

    def gathered(self, packed_df: DataFrame) -> GroupedData:
        """Shuffle the `packed` rows from all mappers and group them by destination bucket."""
        if self._district > 1:
            output_schema = packed_df.drop("places").schema
            packed_df = _group_by_bucket(packed_df).applyInArrow(
                lambda table: self._passed_on(table), output_schema
            )
        return _group_by_bucket(packed_df)

    def _passed_on(self, table: pa.Table) -> pa.Table:
        names = table.drop_columns("bucket").column_names
        fields = dict(zip(names, unpack_fields(table, *names)))
        group_start = get_bucket_id(table) // self._district * self._district
        return pa.table(_pack_by_bucket(group_start + fields.pop("places"), **fields))


def get_bucket_id(table: pa.Table) -> int:
    """Return the bucket id shared by all rows of a grouped table."""
    return table["bucket"][0].as_py()


def unpack_fields(table: pa.Table, *fields: str) -> list[np.ndarray]:
    """Flatten the given list columns of a bucket into one NumPy array each."""
    return [pc.list_flatten(table[name]).to_numpy() for name in fields]


def _group_by_bucket(df: DataFrame) -> GroupedData:
    return df.repartitionById(shuffle_partitions(df.sparkSession), "bucket").groupBy(
        "bucket"
    )


def _pack_by_bucket(bucket: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row per bucket, with a list column for each field."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    offsets = np.append(starts, len(order))
    packed = {
        name: to_list_array(offsets, values[order]) for name, values in fields.items()
    }
    return pa.record_batch({"bucket": bucket[order[starts]].astype(np.int32), **packed})
