"""Time bucketing helpers. Buckets are epoch-aligned, so they use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    transform,
    unix_micros,
    unix_seconds,
)

# Durations in seconds: batch interval for counts, sliding window length, slide interval and standard time units.
BATCH_SECONDS = 5
WINDOW_SECONDS = 5
SLIDE_SECONDS = 3
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

MICROS_PER_SECOND = 1_000_000


def floor_time(timestamp: Column, bucket_seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its bucket."""
    epoch = unix_seconds(timestamp)
    return timestamp_seconds(epoch - pmod(epoch, lit(bucket_seconds)))


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add elapsed seconds to ``timestamp``, unaffected by daylight saving time."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def time_sequence(start: Column, end: Column, step_seconds: int) -> Column:
    """Return an array of timestamps from ``start`` through ``end``, spaced ``step_seconds`` apart."""
    epochs = sequence(unix_seconds(start), unix_seconds(end), lit(step_seconds))
    return transform(epochs, lambda epoch: timestamp_seconds(epoch))


def utc_date(timestamp: Column) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
