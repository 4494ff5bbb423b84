"""Time arithmetic on epoch microseconds, so results are in UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanloom.functions.columns import ColumnOrName, to_column

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round down (toward negative infinity) to a multiple of ``step``."""
    return to_column(value) - F.pmod(to_column(value), F.lit(step))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Floor-divide using integer arithmetic. ``/`` casts to double, which loses precision on epoch nanoseconds."""
    return F.call_function(
        "div", floor_to(value, divisor), F.lit(divisor).cast("bigint")
    )


def window_start(timestamp_us: ColumnOrName, window_size_us: int) -> Column:
    """Return the start timestamp of the epoch-aligned window containing ``timestamp_us``."""
    return F.timestamp_micros(floor_to(timestamp_us, window_size_us))


def utc_date(timestamp_us: ColumnOrName) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(timestamp_us, DAY).cast("int"))
