"""UTC date and ISO week helpers. Calculations are epoch-based, so they do not depend on the session time zone."""

from __future__ import annotations

from calendar import monthrange
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from changescope.functions import ColumnOrName

# Placeholder used when a week is required but none is available.
FIRST_MONDAY = date(1970, 1, 5)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / _MICROS_PER_HOUR


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of a date's month."""
    return F.trunc(day, "month")


def iso_year(day: ColumnOrName) -> Column:
    """Return the ISO week-numbering year, which can differ from the calendar year around New Year."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def week_label(day: ColumnOrName) -> Column:
    """Format a date as an ISO week label, such as ``2026-W01``."""
    return F.format_string("%d-W%02d", iso_year(day), F.weekofyear(day))


def weekday_bit(day: ColumnOrName) -> Column:
    """Encode the weekday as a bitmask. ``bit_count(bit_or(...))`` counts a week's distinct dates in one pass."""
    return F.call_function("shiftleft", F.lit(1), F.weekday(day))


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a typed null if ``day`` is None."""
    return F.lit(day).cast("date")


def week_start_date(day: date) -> date:
    """Return the Monday on or before a Python date, like :func:`week_start`."""
    return day - timedelta(day.weekday())


def week_starts_overlapping_month(month: date) -> set[date]:
    """Return the start dates of all weeks that overlap the given month."""
    return {
        week_start_date(month.replace(day=offset + 1))
        for offset in range(monthrange(month.year, month.month)[1])
    }


def noon_utc(day: date) -> datetime:
    """Return 12:00 UTC on a date, the scheduled time of the daily transform."""
    return datetime.combine(day, time(12), timezone.utc)
