"""Wall-clock time expressions, free of any session time zone.

Alarm times are wall-clock text without a zone. They are parsed to
``timestamp_ntz``. Differences are computed from the wall-clock fields (the
day number, hour, minute and second with its fraction) and shifts with
``timestampadd``; both ignore the session time zone. ``timestampdiff`` is
avoided on purpose: it converts through the session zone, so a daylight-saving
change would move buckets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid alarm time once surrounding white space is removed:
# 'YYYY-MM-DD HH:MM:SS', optionally followed by '.' and digits,
# or 'YYYY-MM-DD HH:MM' (seconds zero).
VALID_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around an alarm time: space, tab, LF, VT, FF, CR.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_space(c: str | Column) -> Column:
    """Removes leading and trailing white space of any kind."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_event_time(c: str | Column) -> Column:
    """Parses a raw alarm time to ``timestamp_ntz``; NULL when invalid.

    The text must match ``VALID_TIME_PATTERN`` and name a real calendar date
    and time ('2014-11-31 00:00:00' and '24:00' are invalid). Fractions of a
    second are kept to the microsecond.
    """
    t = strip_space(c)
    return F.when(t.rlike(VALID_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to ``ts`` on the wall clock."""
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), t)
    return (days * F.lit(86_400_000_000) + F.hour(t).cast("long") * F.lit(3_600_000_000)
            + F.minute(t).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long"))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` (both ``timestamp_ntz``)."""
    return wall_clock_micros(end) - wall_clock_micros(start)


def floor_div(num: str | Column, den: int) -> Column:
    """Exact long division rounding toward minus infinity (``div`` truncates)."""
    n = _col(num)
    d = F.lit(int(den)).cast("long")
    return F.call_function("div", n - F.pmod(n, d), d)


def wall_clock_minutes(ts: str | Column) -> Column:
    """Whole minutes from 1970-01-01 00:00 to ``ts`` on the wall clock."""
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    return days * F.lit(1440) + F.hour(t).cast("long") * F.lit(60) + F.minute(t).cast("long")


def bucket_index(ts: str | Column, origin: str, width_minutes: int) -> Column:
    """Index of the tumbling bucket of ``ts``: floor((ts - origin) / width).

    Negative before the origin; real elapsed days across month and year ends.
    When the origin falls on a whole minute, seconds cannot move a bucket
    border, so whole minutes are compared (three field extractions per row).
    """
    start = dt.datetime.fromisoformat(origin)
    if start.second == 0 and start.microsecond == 0:
        base = int((start - dt.datetime(1970, 1, 1)).total_seconds() // 60)
        return floor_div(wall_clock_minutes(ts) - F.lit(base).cast("long"), int(width_minutes))
    width = int(width_minutes) * 60 * 1_000_000
    return floor_div(micros_between(F.lit(origin).cast("timestamp_ntz"), ts), width)


def floor_to(ts: str | Column, seconds: int, anchor: str = "1970-01-01 00:00:00") -> Column:
    """Floors ``ts`` to a multiple of ``seconds`` counted from ``anchor``.

    Fractions of a second are dropped as part of the floor.
    """
    step = int(seconds) * 1_000_000
    a = F.lit(anchor).cast("timestamp_ntz")
    k = floor_div(micros_between(a, ts), step)
    return F.timestamp_add("MICROSECOND", k * F.lit(step).cast("long"), a)


def slot_index(ts: str | Column, start: str | Column, step_minutes: int) -> Column:
    """floor((ts - start) / step) for a per-row start time."""
    step = int(step_minutes) * 60 * 1_000_000
    return floor_div(micros_between(start, ts), step)
