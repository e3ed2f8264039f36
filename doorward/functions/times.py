"""Time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Sentinel for null timestamps; sorts before any valid epoch day.
NULL_DAY = -(2**31)

_EPOCH = datetime.fromtimestamp(0, UTC)


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Exact integer division that rounds toward negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def ceil_div(value: Column, divisor: int) -> Column:
    """Exact integer division that rounds up."""
    return floor_div(value + (divisor - 1), divisor)


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` that contains ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), seconds * MICROS_PER_SECOND)


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned bucket of width ``seconds``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def floor_datetime(dt: datetime, seconds: int) -> datetime:
    """Like ``floor_time``, but for a Python datetime."""
    dt = dt.astimezone(UTC)
    return dt - (dt - _EPOCH) % timedelta(seconds=seconds)


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of UTC days since the epoch, or ``NULL_DAY`` for a null timestamp."""
    return F.coalesce(time_bucket(timestamp, DAY), F.lit(NULL_DAY))


def datetime_to_epoch_day(dt: datetime) -> int:
    """Like ``epoch_day``, but for a Python datetime."""
    return (dt.astimezone(UTC) - _EPOCH).days


def epoch_micros(dt: datetime) -> int:
    return (dt.astimezone(UTC) - _EPOCH) // timedelta(microseconds=1)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def plus_seconds(timestamp: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
