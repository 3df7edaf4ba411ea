"""Epoch-millisecond event times to timestamps, text forms and calendar parts, all in UTC.

Timestamps are instants. Every wall-clock part (hour, day, text form) is taken from the UTC wall
clock of the instant, so results do not depend on the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall(t) -> Column:
    """The UTC wall-clock time of an instant, as a timestamp without time zone."""
    return F.convert_timezone(None, F.lit("UTC"), _col(t))


def ts_timestamp(ts="ts") -> Column:
    """Epoch ms to a timestamp with the milliseconds kept."""
    return F.timestamp_millis(_col(ts))


def ts_second(ts="ts") -> Column:
    """Epoch ms cut down to the whole second."""
    ts = _col(ts)
    return F.timestamp_millis(ts - F.pmod(ts, F.lit(1000)))


def epoch_seconds_text(ts="ts") -> Column:
    """Epoch ms divided by 1000, rounded down, as decimal text."""
    ts = _col(ts)
    return ((ts - F.pmod(ts, F.lit(1000))) / F.lit(1000)).cast("long").cast("string")


def start_text(ts="ts") -> Column:
    """Event time as ``yyyy-MM-dd HH:mm:ss`` (24-hour clock, fraction dropped)."""
    return F.date_format(utc_wall(ts_timestamp(ts)), "yyyy-MM-dd HH:mm:ss")


def event_date(ts="ts") -> Column:
    """The UTC calendar date of an epoch-ms time."""
    return F.to_date(utc_wall(ts_timestamp(ts)))


def hour_start(ts="ts") -> Column:
    """Epoch ms truncated to the hour, as a timestamp."""
    ts = _col(ts)
    return F.timestamp_millis(ts - F.pmod(ts, F.lit(3_600_000)))


WEEKDAY_MONDAY_0 = "monday0"
WEEKDAY_MONDAY_1 = "monday1"
WEEKDAY_SUNDAY_0 = "sunday0"


def weekday(t: Column, base: str) -> Column:
    """Weekday of a UTC wall-clock timestamp in one of three numbering conventions."""
    if base == WEEKDAY_MONDAY_0:
        return F.weekday(t)
    if base == WEEKDAY_MONDAY_1:
        return F.weekday(t) + 1
    if base == WEEKDAY_SUNDAY_0:
        return F.dayofweek(t) - 1
    raise ValueError(f"unknown weekday base {base!r}")


def calendar_parts(t, base: str = WEEKDAY_MONDAY_0) -> list[Column]:
    """hour, day of month, ISO week, month, calendar year and weekday of an instant, in UTC."""
    t = utc_wall(t)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        weekday(t, base).alias("weekday"),
    ]


def month_text_and_weekday_sunday0_text(t) -> list[Column]:
    """Parts with month and weekday (Sunday = 0) as undecorated decimal text."""
    w = utc_wall(t)
    return [
        F.hour(w).alias("hour"), F.dayofmonth(w).alias("day"), F.weekofyear(w).alias("week"),
        F.month(w).cast("string").alias("month"), F.year(w).alias("year"),
        (F.dayofweek(w) - 1).cast("string").alias("weekday"),
    ]


def utc_text(t, pattern: str) -> Column:
    """An instant formatted on the UTC wall clock."""
    return F.date_format(utc_wall(t), pattern)
