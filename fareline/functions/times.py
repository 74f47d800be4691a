"""Wall-clock time helpers that give the same answer under every session time zone.

Trip times are wall-clock ``timestamp_ntz`` values. Several Spark functions route such
values through the session time zone: ``date_trunc`` returns a zoned timestamp, and
``timestamp_diff`` / ``timestamp_add`` shift values that fall in a daylight-saving gap.
These helpers use only field extraction, ``make_timestamp_ntz`` and interval arithmetic
(``ntz - ntz`` and ``ntz + interval``), which Spark evaluates on the wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000
_US_PER_MINUTE = 60_000_000


def ntz_epoch() -> Column:
    """The wall-clock epoch, built from text so no session time zone is involved."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def interval_micros(iv: Column) -> Column:
    """Length of a day-time interval in microseconds (negative for a negative interval)."""
    return (F.extract(F.lit("DAY"), iv).cast("long") * _US_PER_DAY
            + F.extract(F.lit("HOUR"), iv).cast("long") * _US_PER_HOUR
            + F.extract(F.lit("MINUTE"), iv).cast("long") * _US_PER_MINUTE
            + (F.extract(F.lit("SECOND"), iv) * 1_000_000).cast("long"))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` on the wall clock; null if either is null."""
    return interval_micros(end - start)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds (truncated) from ``start`` to ``end`` on the wall clock."""
    return (micros_between(start, end) / 1_000_000).cast("long")


def epoch_micros(ts: Column) -> Column:
    """Microseconds of a wall-clock time since the wall-clock epoch."""
    return micros_between(ntz_epoch(), ts)


def from_epoch_micros(micros: Column) -> Column:
    """The wall-clock time ``micros`` microseconds after the wall-clock epoch."""
    secs = (micros / 1_000_000).cast("decimal(18,6)")
    return ntz_epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def plus_hours(ts: Column, hours: Column | int) -> Column:
    """A wall-clock time moved by whole hours."""
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return ts + F.make_dt_interval(F.lit(0), h.cast("int"), F.lit(0), F.lit(0))


def plus_days(ts: Column, days: Column | int) -> Column:
    """A wall-clock time moved by whole days."""
    d = days if isinstance(days, Column) else F.lit(days)
    return ts + F.make_dt_interval(d.cast("int"), F.lit(0), F.lit(0), F.lit(0))


def wall_clock(ts: Column, zone: str = "UTC") -> Column:
    """Wall-clock ``timestamp_ntz`` of a zoned ``timestamp`` as read in ``zone``."""
    utc = from_epoch_micros(F.unix_micros(ts))
    if zone.upper() in ("UTC", "Z", "GMT"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def hour_start(ts: Column) -> Column:
    """A wall-clock timestamp truncated to its clock hour, still ``timestamp_ntz``."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def month_start(year: Column, month: Column) -> Column:
    """First instant of a calendar month as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def next_month_start(year: Column, month: Column) -> Column:
    """First instant of the calendar month after (year, month)."""
    return F.add_months(F.make_date(year, month, F.lit(1)), 1).cast("timestamp_ntz")
