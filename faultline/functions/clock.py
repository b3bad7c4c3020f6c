"""Time arithmetic in UTC.

Spark's calendar functions depend on the session time zone. These helpers use epoch time instead, so a
reading is assigned the same date on every cluster.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def timestamp_literal(dt: datetime) -> Column:
    return F.lit(as_utc(dt))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def floor_periods(n_micros: Column, period: timedelta) -> Column:
    """Return the floor of ``n_micros / period``, exact even for negative and very large values."""
    return F.call_function(
        "div",
        n_micros - F.pmod(n_micros, F.lit(to_micros(period))),
        F.lit(to_micros(period)),
    )


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the epoch-aligned period that contains ``timestamp``."""
    return floor_periods(F.unix_micros(timestamp), period)


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    return F.timestamp_micros(period_index(timestamp, period) * to_micros(period))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month formatted as ``yyyy-MM``."""
    return F.date_format(utc_day(timestamp), "yyyy-MM")


def parse_utc(text: Column) -> Column:
    """Parse a timestamp string as UTC, returning null for an invalid date or time."""
    timestamp_ntz = F.when(~text.startswith("0000"), text).try_cast("timestamp_ntz")
    since_epoch = timestamp_ntz - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_micros(
        F.call_function("div", since_epoch, F.lit(timedelta(microseconds=1)))
    )
