"""Time decoding and calendar columns (all in a UTC session).

Four weekday numberings occur in the music loads; each has its own helper so a
pipeline preset states which one it uses.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of the statistical-package date encoding.
SAS_EPOCH = _dt.date(1960, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a wall-clock UTC timestamp, milliseconds kept."""
    return F.timestamp_millis(_col(ms)).cast("timestamp_ntz")


def millis_to_whole_seconds(ms: Column | str) -> Column:
    """Epoch milliseconds cut to whole seconds by integer division."""
    return F.timestamp_seconds(F.floor(_col(ms) / F.lit(1000))).cast("timestamp_ntz")


def date_key(d: Column | str) -> Column:
    """Integer day key such as 20170214, computed without string formatting."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_monday0(t: Column | str) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(t)).cast("int")


def weekday_sunday0(t: Column | str) -> Column:
    """Sunday = 0 ... Saturday = 6."""
    return (F.dayofweek(_col(t)) - 1).cast("int")


def weekday_sunday1(t: Column | str) -> Column:
    """Sunday = 1 ... Saturday = 7."""
    return F.dayofweek(_col(t)).cast("int")


def weekday_iso(t: Column | str) -> Column:
    """ISO numbering: Monday = 1 ... Sunday = 7."""
    return (F.weekday(_col(t)) + 1).cast("int")


def is_weekend(t: Column | str) -> Column:
    return weekday_iso(t) >= 6


def sas_date(days: Column | str) -> Column:
    """Days since 1960-01-01 (a double) to a date; NULL stays NULL."""
    return F.date_add(F.lit(SAS_EPOCH), _col(days).cast("int"))


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


def month_end(d: Column | str) -> Column:
    return F.last_day(_col(d))


def months_back_window(as_of: _dt.date, months: int) -> tuple[_dt.date, _dt.date]:
    """First and last day of the calendar month ``months`` before ``as_of``'s."""
    idx = as_of.year * 12 + (as_of.month - 1) - months
    first = _dt.date(idx // 12, idx % 12 + 1, 1)
    nxt = idx + 1
    last = _dt.date(nxt // 12, nxt % 12 + 1, 1) - _dt.timedelta(days=1)
    return first, last


def calendar_parts(t: Column | str, weekday: Column) -> list[Column]:
    """hour, day, ISO week, month, year and the given weekday of a timestamp."""
    t = _col(t)
    return [
        F.hour(t).cast("int").alias("hour"),
        F.dayofmonth(t).cast("int").alias("day"),
        F.weekofyear(t).cast("int").alias("week"),
        F.month(t).cast("int").alias("month"),
        F.year(t).cast("int").alias("year"),
        weekday.alias("weekday"),
    ]
