"""Arithmetic on UTC timestamps stored as `timestamp_ntz`.

This module avoids `date_trunc`, `timestampdiff` and `unix_millis`, which depend on the session
time zone and shift timestamps around DST transitions.
"""

import re
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)
# Seconds per unit suffix in an interval string such as `15m`.
_UNIT_SECONDS = {"s": 1, "m": 60, "h": 3_600, "d": 86_400, "w": 604_800}


def timestamp_literal(dt: datetime) -> Column:
    """Return a `timestamp_ntz` literal in UTC. Naive datetimes are treated as UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def in_time_range(time: Column, start: datetime | None, end: datetime | None) -> Column:
    """Check whether `time` is within an inclusive range. A bound of None means unbounded."""
    after_start = F.lit(True) if start is None else time >= timestamp_literal(start)
    return (
        after_start if end is None else after_start & (time <= timestamp_literal(end))
    )


def duration_to_micros(duration: Column) -> Column:
    """Convert the difference between two timestamps to microseconds."""
    return (_duration_to_seconds(duration) * 1_000_000).cast("long")


def epoch_micros(time: Column) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return duration_to_micros(time - timestamp_literal(_EPOCH))


def epoch_millis(time: Column) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return F.floor(_duration_to_seconds(time - timestamp_literal(_EPOCH)) * 1_000).cast(
        "long"
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp."""
    return F.timestamp_add("MILLISECOND", millis, timestamp_literal(_EPOCH))


def day_of(time: Column) -> Column:
    """Return the date part of `time`."""
    return time.cast("date")


def month_of(time: Column) -> Column:
    """Return the first day of the month containing `time`."""
    return F.trunc(day_of(time), "month")


def epoch_hour(time: Column) -> Column:
    """Convert a timestamp to hours since the epoch, rounding down."""
    return F.unix_date(day_of(time)) * 24 + F.hour(time)


def week_start(time: Column) -> Column:
    """Return the date of the Monday on or before `time`."""
    return F.trunc(day_of(time), "week")


def interval_seconds(interval: str) -> int:
    """Parse an interval string such as `15m` or `4h` into seconds."""
    match = re.fullmatch(r"([1-9][0-9]*)([smhdw])", interval)
    if match is None:
        raise ValueError(
            f"{interval!r} is not an interval of fixed length, such as '4h'"
        )
    return int(match[1]) * _UNIT_SECONDS[match[2]]


def bucket_start(time: Column, interval: str) -> Column:
    """Truncate `time` to the start of its bucket, with buckets aligned to midnight."""
    bucket_seconds = interval_seconds(interval)
    if _UNIT_SECONDS["d"] % bucket_seconds:
        raise ValueError(f"buckets of {interval!r} do not divide a day evenly")
    midnight = day_of(time).cast("timestamp_ntz")
    bucket_index = F.floor((time - midnight).cast("long") / bucket_seconds)
    return F.timestamp_add("SECOND", bucket_index * bucket_seconds, midnight)


def _duration_to_seconds(duration: Column) -> Column:
    return duration.cast("decimal(20, 6)")
