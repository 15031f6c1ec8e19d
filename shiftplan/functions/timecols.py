"""Wall-clock time arithmetic on ``timestamp_ntz`` columns.

Everything here avoids the session time zone: differences subtract the two
values into a day-time interval (``timestamp_diff`` would convert through the
session zone and lose an hour at a clock change), and shifts add intervals,
so a 07:00 shift stays at 07:00 and an eight-hour night stays eight hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

from .. import settings

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_SECOND = 1_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal from a string or naive datetime."""
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def micros_between(start, end) -> Column:
    """Whole microseconds from ``start`` to ``end`` (bigint)."""
    seconds = (col(end) - col(start)).cast("interval second").cast("decimal(38,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def hours_between(start, end) -> Column:
    """Hours from ``start`` to ``end`` as a double."""
    return micros_between(start, end) / F.lit(MICROS_PER_HOUR)


def hours_from_micros(micros) -> Column:
    return col(micros) / F.lit(MICROS_PER_HOUR)


def add_days(ts, days) -> Column:
    return col(ts) + F.make_dt_interval(days=F.lit(days) if isinstance(days, int) else days)


def add_micros(ts, micros) -> Column:
    return F.timestamp_add("MICROSECOND", micros if isinstance(micros, Column) else F.lit(micros), col(ts))


def day_start(date_col) -> Column:
    """Midnight at the start of a date, as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(
        F.year(date_col), F.month(date_col), F.dayofmonth(date_col), F.lit(0), F.lit(0), F.lit(0)
    )


def hour_floor(ts) -> Column:
    """Start of the clock hour holding ``ts``."""
    c = col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def period_id(ts, anchor: dt.date = settings.ANCHOR) -> Column:
    """Fourteen-day period holding the calendar date of ``ts`` (negative before ``anchor``)."""
    days = F.datediff(F.to_date(col(ts)), F.lit(anchor))
    return F.floor(days / F.lit(settings.PERIOD_DAYS)).cast("int")


def period_start(pid, anchor: dt.date = settings.ANCHOR) -> Column:
    return F.date_add(F.lit(anchor), col(pid) * F.lit(settings.PERIOD_DAYS))


def period_end(pid, anchor: dt.date = settings.ANCHOR) -> Column:
    return F.date_add(F.lit(anchor), (col(pid) + 1) * F.lit(settings.PERIOD_DAYS))


def period_bounds(pid: int, anchor: dt.date = settings.ANCHOR) -> tuple[dt.datetime, dt.datetime]:
    """Driver-side wall-clock bounds ``[start, end)`` of period ``pid``."""
    start = dt.datetime.combine(anchor, dt.time()) + dt.timedelta(days=settings.PERIOD_DAYS * pid)
    return start, start + dt.timedelta(days=settings.PERIOD_DAYS)


def period_of(moment, anchor: dt.date = settings.ANCHOR) -> int:
    """Driver-side period id of a wall-clock moment."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    day = moment.date() if isinstance(moment, dt.datetime) else moment
    return (day - anchor).days // settings.PERIOD_DAYS


def to_datetime(moment) -> dt.datetime:
    return dt.datetime.fromisoformat(moment) if isinstance(moment, str) else moment


def overlaps(a_start, a_end, b_start, b_end) -> Column:
    """Half-open intervals ``[a_start, a_end)`` and ``[b_start, b_end)`` share an instant."""
    return (col(a_start) < col(b_end)) & (col(b_start) < col(a_end))


def covered_days(start, end) -> Column:
    """Array of the calendar dates that the half-open interval touches."""
    last = F.to_date(add_micros(end, -1))
    return F.sequence(F.to_date(col(start)), last)


def iso_weekday(ts) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return ((F.dayofweek(col(ts)) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


def time_bucket(ts, days: int = settings.SEQUENCE_BUCKET_DAYS) -> Column:
    """Index of the ``days``-wide bucket holding ``ts`` (counted from 1970-01-01)."""
    return F.floor(F.datediff(F.to_date(col(ts)), F.lit(dt.date(1970, 1, 1))) / F.lit(days)).cast("long")
