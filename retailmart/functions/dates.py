"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day_of(ts_col: str) -> Column:
    """Cast a timestamp to a date."""
    return F.col(ts_col).cast("date")


def week_of(ts_col: str) -> Column:
    """Truncate a timestamp to the Monday that starts its week."""
    return F.trunc(day_of(ts_col), "week")


def month_of(ts_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(day_of(ts_col), "month")


def epoch_hour(ts_col: str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return F.unix_date(day_of(ts_col)).cast("long") * 24 + F.hour(ts_col)


def dated_between(ts_col: str, first_day: date, last_day: date) -> Column:
    """Build an inclusive date range filter, using plain comparisons for predicate pushdown."""
    return (F.col(ts_col) >= timestamp_ntz_literal(first_day)) & (
        F.col(ts_col) < timestamp_ntz_literal(last_day + timedelta(1))
    )


def years_since(ts_col: str, today: date) -> Column:
    """Return the calendar years from a timestamp to ``today``, ignoring month and day."""
    return F.lit(today.year) - F.year(ts_col)


def next_anniversary(date_col: str, today: date) -> Column:
    """Return the first anniversary on or after ``today``. Feb 29 is Feb 28 in non-leap years."""
    months = 12 * years_since(date_col, today)
    this_year = F.add_months(date_col, months)
    return F.when(this_year >= today, this_year).otherwise(
        F.add_months(date_col, months + 12)
    )


def monday_of(day: date) -> date:
    """Return the Monday on or before ``day``."""
    return day - timedelta(day.weekday())


def months_before(day: date, months: int) -> date:
    """Subtract ``months`` from ``day``, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - months, 12)
    month_end = date(year, month + 1, 1) - timedelta(1)
    return month_end.replace(day=min(day.day, month_end.day))
