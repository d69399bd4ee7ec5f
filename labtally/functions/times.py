"""Arithmetic on `timestamp_ntz` values that is independent of the session time zone.

`timestampdiff`, `unix_millis` and `date_format` first cast to a zoned timestamp, which shifts
values around DST transitions. Subtracting timestamps and casting to a date do not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(text: str) -> Column:
    """Create a `timestamp_ntz` literal from an ISO date or datetime string."""
    return F.lit(text).cast("timestamp_ntz")


def received_before(cutoff: str) -> Column:
    return F.col("received_at") < timestamp_literal(cutoff)


def truncate_to_day(timestamp: str) -> Column:
    return F.col(timestamp).cast("date")


def truncate_to_month(timestamp: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact, signed seconds from `start` to `end`, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the exact seconds since the Unix epoch."""
    return seconds_between(timestamp_literal("1970-01-01"), timestamp)


def epoch_millis(timestamp: Column) -> Column:
    """Return the milliseconds since the Unix epoch, rounded down."""
    return F.floor(epoch_seconds(timestamp) * 1000).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return (epoch_seconds(timestamp) * 1_000_000).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_literal("1970-01-01") + micros * F.expr("INTERVAL 1 MICROSECOND")
