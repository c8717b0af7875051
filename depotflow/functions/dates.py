"""Decoding of dates and times that the warehouse system stores split into parts.

All decoders are built-in column expressions: an impossible part gives NULL
instead of failing the job, and no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in values the source uses for "no date".
NO_DATE_TS = "1900-01-01 00:00:00"
NO_CHANGE_TS = "1900-01-01 00:00:01"
EMPTY_PLANNED_TS = "0001-01-01 00:00:00"


def ts_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_ymd(year, month, day) -> Column:
    """The calendar date of numeric parts, NULL when any part is NULL or impossible.

    Years outside 1..9999, months outside 1..12 and days past the end of the
    month (29 February of a common year included) give NULL.
    """
    y, m, d = _col(year), _col(month), _col(day)
    in_range = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    midnight = F.try_make_timestamp_ntz(*[part.cast("int") for part in (y, m, d)], F.lit(0), F.lit(0), F.lit(0))
    return F.when(in_range, midnight.cast("date"))


def date_from_parts(century, year2, month, day) -> Column:
    """Date from century, two-digit year, month and day (``century * 100 + year``)."""
    return date_from_ymd(_col(century) * 100 + _col(year2), month, day)


def time_of_day(hhmmss) -> Column:
    """Day-time interval of an ``HHMMSS`` number, NULL when not a valid time."""
    t = _col(hhmmss)
    h = F.floor(t / 10000).cast("int")
    m = (F.floor(t / 100) % 100).cast("int")
    s = (t % 100).cast("int")
    valid = t.between(0, 235959) & (m <= 59) & (s <= 59)
    return F.when(valid, F.make_dt_interval(F.lit(0), h, m, s))


def timestamp_from_date_time(date_col: Column, hhmmss) -> Column:
    """Timestamp of a date and an ``HHMMSS`` number; NULL if either is invalid."""
    return date_col.cast("timestamp_ntz") + time_of_day(hhmmss)


def timestamp_from_parts(century, year2, month, day, hhmmss) -> Column:
    """Timestamp from century, two-digit year, month, day and ``HHMMSS``.

    This is the ``yyyyMMddHHmmss`` change stamp of barcodes and items.
    """
    return timestamp_from_date_time(date_from_parts(century, year2, month, day), hhmmss)


def floor_nulls(c, floor: str = NO_DATE_TS) -> Column:
    """Replace a NULL time with the floor used when comparing change times."""
    return F.coalesce(_col(c), ts_literal(floor))


def latest_change(*cols, floor: str = NO_DATE_TS) -> Column:
    """Greatest of several change times, each NULL counted as ``floor``."""
    return F.greatest(*[floor_nulls(c, floor) for c in cols])


def hours_between(later, earlier) -> Column:
    """Hours from ``earlier`` to ``later`` as a double, on wall-clock times (no zone, no DST)."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) / F.lit(3_600_000_000.0)
