"""Column expressions shared by several operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def positions(count: Column) -> Column:
    """Return the sequence from 1 to `count`, or an empty array if `count` is less than 1."""
    return when(count > 0, sequence(lit(1), count.cast("int"))).otherwise(array())


def hash_bucket(key: Column | str, n_buckets: Column | int) -> Column:
    """Hash the key to a bucket in `[0, n_buckets)`. Deterministic across task retries."""
    return pmod(xxhash64(key), lit(n_buckets))


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand the struct's fields into columns, replacing existing columns with the same names."""
    temp_col = f"_{uuid.uuid4().hex}"
    rows = rows.withColumn(temp_col, struct)
    names = rows.schema[temp_col].dataType.names
    return rows.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )
