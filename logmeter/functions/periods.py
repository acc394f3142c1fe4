"""Calendar periods of the rollups: hour, day, month and year.

Period bounds are built from the wall-clock fields of a TIMESTAMP_NTZ value
(``make_timestamp_ntz`` of its parts) and moved with interval arithmetic,
which never consults a time zone. ``date_trunc`` is avoided on purpose: it
returns a zoned timestamp, and the round trip through the session zone can
shift a wall-clock hour around a daylight-saving change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LEVELS = ("hour", "day", "month", "year")
LEVEL_BELOW = {"day": "hour", "month": "day", "year": "month"}


def period_start(ts: Column, level: str) -> Column:
    """Start of the period of ``level`` holding wall-clock time ``ts``."""
    zero = F.lit(0)
    if level == "hour":
        return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), zero, zero)
    if level == "day":
        return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), zero, zero, zero)
    if level == "month":
        return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), zero, zero, zero)
    if level == "year":
        return F.make_timestamp_ntz(F.year(ts), F.lit(1), F.lit(1), zero, zero, zero)
    raise ValueError(f"unknown period level {level!r}")


def step(level: str) -> Column:
    """One period of ``level`` as an interval."""
    return {
        "hour": F.expr("INTERVAL 1 HOUR"),
        "day": F.expr("INTERVAL 1 DAY"),
        "month": F.expr("INTERVAL 1 MONTH"),
        "year": F.expr("INTERVAL 1 YEAR"),
    }[check_level(level)]


def period_end(start: Column, level: str) -> Column:
    return start + step(level)


def period_end_of(level_col: Column, start: Column) -> Column:
    """End of a period whose level is a column value."""
    expr = None
    for level in LEVELS:
        branch = period_end(start, level)
        expr = F.when(level_col == level, branch) if expr is None else expr.when(level_col == level, branch)
    return expr


def level_buckets(ts: Column, levels=LEVELS) -> Column:
    """Array of (period_level, period_start_date) structs, one per level."""
    return F.array(*[F.struct(F.lit(level).alias("period_level"),
                              period_start(ts, level).alias("period_start_date"))
                     for level in levels])


def period_label(level_col: Column, start: Column) -> Column:
    """Storage partition value: date for hour and day rows, month or year otherwise."""
    return (F.when(level_col.isin("hour", "day"), F.date_format(start, "yyyy-MM-dd"))
            .when(level_col == "month", F.date_format(start, "yyyy-MM"))
            .otherwise(F.date_format(start, "yyyy")))


def check_level(level: str) -> str:
    if level not in LEVELS:
        raise ValueError(f"period level must be one of {LEVELS}, not {level!r}")
    return level


def calendar(start: Column, end_exclusive: Column, level: str) -> Column:
    """Array of period starts in [start, end) at ``level``; empty when end <= start."""
    last = end_exclusive - step(level)
    return F.when(start < end_exclusive, F.sequence(start, last, step(level))).otherwise(
        F.array().cast("array<timestamp_ntz>"))


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime, date or ISO text.

    Built from text: a Python datetime literal would pass through the
    Python process's zone and the session zone on its way to a zone-free
    value, and could shift when the two differ.
    """
    import datetime as dt
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def fewest_periods(start: dt.datetime, end: dt.datetime) -> dict[str, list[dt.datetime]]:
    """The fewest years, months, days and hours that make up [start, end), as their starts by level.

    Both bounds must be full hours. At each point the longest period that
    begins there and fits is taken; as periods nest, no choice is shorter.
    """
    if any(t != t.replace(minute=0, second=0, microsecond=0) for t in (start, end)):
        raise ValueError("a range of stored periods begins and ends on a full hour")
    out: dict[str, list[dt.datetime]] = {level: [] for level in LEVELS}
    while start < end:
        month = start.replace(day=1, hour=0) + dt.timedelta(32)
        for level, first, after in (
                ("year", start.replace(month=1, day=1, hour=0), start.replace(year=start.year + 1, month=1, day=1, hour=0)),
                ("month", start.replace(day=1, hour=0), month.replace(day=1)),
                ("day", start.replace(hour=0), start.replace(hour=0) + dt.timedelta(1)),
                ("hour", start, start + dt.timedelta(hours=1))):
            if first == start and after <= end:
                out[level].append(start)
                start = after
                break
    return out


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from one full hour to another, by wall clock."""
    return F.date_diff(F.to_date(end), F.to_date(start)) * 24 + F.hour(end) - F.hour(start)
