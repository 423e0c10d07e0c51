"""Arithmetic on UTC times stored as ``timestamp_ntz``.

``unix_timestamp`` and ``date_trunc`` would convert these values using the session time zone;
these expressions are independent of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds(count: int) -> Column:
    """Return an interval of ``count`` seconds."""
    return F.expr(f"INTERVAL '{count}' SECOND")


def period_number(time: Column, period_seconds: int) -> Column:
    """Return the number of periods from the Unix epoch to ``time``, rounded down."""
    return F.floor(_epoch_seconds(time) / period_seconds)


def period_start(time: Column, period_seconds: int) -> Column:
    """Truncate ``time`` to the start of its period, e.g. to the hour."""
    return from_epoch_seconds(period_number(time, period_seconds) * period_seconds)


def from_epoch_seconds(epoch_seconds: Column) -> Column:
    return F.expr(_EPOCH) + seconds(1) * epoch_seconds


def as_instant(time: Column) -> Column:
    """Convert to the equivalent ``timestamp``, the type that watermarks require."""
    return F.timestamp_seconds((time - F.expr(_EPOCH)).cast("decimal(18,6)"))


def _epoch_seconds(time: Column) -> Column:
    day = time.cast("date")
    return F.unix_date(day).cast("long") * DAY + (
        time - day.cast("timestamp_ntz")
    ).cast("long")
