"""Tests that packed entries are shuffled to their buckets, directly or via an intermediate hop."""

import numpy as np
import pyarrow as pa
import pytest

from optionledger.llm.buckets import BucketShuffle, get_bucket_id, unpack_fields
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("fan_out", [1, 7, 50, 51])
def test_shuffle_delivers_each_entry_once_within_fan_out_limit(spark, fan_out):
    shuffle = BucketShuffle(50, fan_out)
    num_partitions = 4

    def pack_batches(batches):
        for batch in batches:
            numbers = batch["id"].to_numpy()
            yield shuffle.packed(numbers[0], numbers % 50, numbers=numbers)

    def unpack_bucket(rows):
        [numbers] = unpack_fields(rows, "numbers")
        return pa.table(
            {"bucket": np.full(len(numbers), get_bucket_id(rows)), "number": numbers}
        )

    packed_df = spark.range(0, 1004, 1, num_partitions).mapInArrow(
        pack_batches, shuffle.schema(numbers="bigint")
    )
    unpacked_df = shuffle.gathered(packed_df).applyInArrow(
        unpack_bucket, "bucket bigint, number bigint"
    )
    assert packed_df.count() <= num_partitions * fan_out
    assert_same_rows(
        collect_rows(unpacked_df), [(number % 50, number) for number in range(1004)]
    )
