"""Monitoring calendar helpers. Weeks run Monday to Sunday, and week numbers never reset."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_add, datediff, floor, format_string, lit

from driftgauge.config import FIRST_MONDAY
from driftgauge.functions.values import as_column


def week_index(moment: Column | str) -> Column:
    """Return the week number of a date or timestamp; 0 or less before ``FIRST_MONDAY``."""
    days = datediff(as_column(moment).cast("date"), lit(FIRST_MONDAY))
    return (floor(days / 7) + 1).cast("int")


def week_of(day: date) -> int:
    """Return the week number of a Python date, matching :func:`week_index`."""
    return (day - FIRST_MONDAY) // timedelta(weeks=1) + 1


def monday_of(week: int) -> date:
    """Return the first day of a week."""
    return FIRST_MONDAY + timedelta(weeks=week - 1)


def sunday_of(week: int) -> date:
    """Return the last day of a week."""
    return monday_of(week) + timedelta(days=6)


def is_on_or_before(moment: Column | str, end_date: date | None) -> Column:
    """Match times through the end of ``end_date``. The column is not cast, to allow pushdown."""
    return as_column(moment) < _midnight(end_date, 1)


def within_days(moment: Column | str, end_date: date | None, days: int) -> Column:
    """Match times in the ``days`` calendar days ending on ``end_date``, inclusive."""
    return (as_column(moment) >= _midnight(end_date, 1 - days)) & is_on_or_before(
        moment, end_date
    )


def batch_name(week: Column | str) -> Column:
    """Format a week's batch name, such as ``week_06`` or ``week_105``."""
    return format_string("week_%02d", week)


def run_name(week: Column | str) -> Column:
    """Format a week's monitoring run name, such as ``monitoring_week_06``."""
    return format_string("monitoring_week_%02d", week)


def _midnight(day: date | None, offset_days: int) -> Column:
    return date_add(lit(day).cast("date"), offset_days).cast("timestamp_ntz")
