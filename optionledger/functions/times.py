"""Timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    unix_micros,
)

_MICROSECONDS_PER_HOUR = 3_600_000_000


def add_hours(timestamp: Column | str, hours: int) -> Column:
    """Add elapsed hours to a timestamp, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + hours * _MICROSECONDS_PER_HOUR)


def period_number(timestamp: Column | str, hours: int) -> Column:
    """Return the index of the timestamp's `hours`-long tumbling window since the Unix epoch."""
    epoch_micros = unix_micros(timestamp).cast("decimal(19,0)")
    return floor(epoch_micros / (hours * _MICROSECONDS_PER_HOUR)).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return date_from_unix_date(period_number(timestamp, 24))
