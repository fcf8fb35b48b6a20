"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation. Time arithmetic is done on epoch values so the
results are UTC whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
GRAINS = ("day", "week", "month", "quarter", "year")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(flag: str | Column = "is_deleted") -> Column:
    """Soft-delete flag stored as text: only exactly 'False' is live."""
    return col(flag).eqNullSafe(F.lit("False"))


def channel_key(c: str | Column = "channel") -> Column:
    """Lower-cased channel, NULL spelled 'null'; white space is kept."""
    return F.coalesce(F.lower(col(c)), F.lit("null"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / DAY_SECONDS).cast("int"))


def bucket_start(ts: str | Column, minutes: int = 10) -> Column:
    """Start of the ``minutes``-wide UTC bucket holding ``ts`` (seconds dropped)."""
    secs = F.unix_seconds(col(ts))
    width = minutes * 60
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(width)))


def period_start(d: str | Column, grain: str) -> Column:
    """First day of the calendar unit holding date ``d``; weeks start Monday."""
    if grain == "day":
        return col(d)
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}")
    return F.trunc(col(d), grain)


def round_half_up(x: str | Column, scale: int = 0) -> Column:
    """Round half away from zero (decimal rounding, never banker's)."""
    return F.round(col(x).cast("decimal(38,6)") if scale else col(x), scale)


def rounded_ratio(num: str | Column, den: str | Column, scale: int = 0) -> Column:
    """num / den rounded half away from zero, NULL when den is 0.

    Whole-number division of the doubled operands, so no digit is lost
    before rounding. Amounts may have two decimals."""
    n, d = col(num).cast("decimal(24,2)") * 10 ** scale, col(den).cast("decimal(24,2)")
    size = F.call_function("div", 2 * F.abs(n) + F.abs(d), F.nullif(2 * F.abs(d), F.lit(0)))
    signed = F.when((n < 0) != (d < 0), -size).otherwise(size)
    return signed if not scale else signed.cast("decimal(20,0)") / 10 ** scale


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def yesterday() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
