"""Calendar helpers that never depend on the session time zone.

Ratings carry epoch seconds. The review week of a rating is the Monday on or
before its UTC calendar date. ``date_trunc('week', ...)`` would follow the
session time zone, so the arithmetic here works on whole days since the epoch
instead: day ``d`` is a Thursday when ``d = 0``, so ``pmod(d + 3, 7)`` is the
number of days since the preceding Monday.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# 0001-01-03, the first Wednesday with a Monday in year 1, and 9999-12-31.
FIRST_DAY, LAST_DAY = -719160, 2932896


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(ts_seconds: Column | str) -> Column:
    """Whole UTC days since 1970-01-01, rounding towards minus infinity.

    Null outside the years 1 to 9999, as for a time in microseconds; such rows
    share a null date and a null week.
    """
    day = F.floor(_col(ts_seconds) / F.lit(SECONDS_PER_DAY))
    return F.when(day.between(FIRST_DAY, LAST_DAY), day).cast("int")


def utc_date(ts_seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds (0 and -1 give 1970-01-01 and 1969-12-31)."""
    return F.date_from_unix_date(epoch_day(ts_seconds))


def monday_of_day(day: Column) -> Column:
    """The Monday on or before an epoch day number, as a date."""
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def week_of_epoch(ts_seconds: Column | str) -> Column:
    """Review week of epoch seconds: the Monday on or before the UTC date."""
    return monday_of_day(epoch_day(ts_seconds))


def week_of_date(d: Column | str) -> Column:
    """The Monday on or before a date."""
    return monday_of_day(F.unix_date(_col(d)))


def week_of_local_timestamp(ts: Column | str) -> Column:
    """Review week of a timestamp without time zone that holds UTC wall time."""
    return week_of_date(F.to_date(_col(ts)))


def epoch_second_from(ts: Column | str) -> Column:
    """The first whole epoch second that is not before a timestamp without time zone, read as UTC."""
    ts = _col(ts)
    second = F.ceil(F.extract(F.lit("SECOND"), ts)).cast("bigint")
    return F.unix_date(F.to_date(ts)).cast("bigint") * SECONDS_PER_DAY + F.hour(ts) * 3600 + F.minute(ts) * 60 + second
