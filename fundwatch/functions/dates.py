"""Column expressions for the reporting calendar, all independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_format,
    date_sub,
    datediff,
    floor,
    least,
    lit,
    make_dt_interval,
    trunc,
    when,
)

from fundwatch.rules import DATE_LABEL_FORMAT, EVENING_RUN

# Day-of-week values returned by Spark's weekday().
MONDAY, FRIDAY, SATURDAY = 0, 4, 5

_REFERENCE_MONDAY = date(1970, 1, 5)


def is_weekday(day: Column) -> Column:
    """Check whether the date is a weekday (Monday to Friday)."""
    return F.weekday(day) < SATURDAY


def month_start(day: Column) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(day, "month")


def report_date(run_date: Column) -> Column:
    """Return the day before the run date, or Friday for a Monday run."""
    return date_sub(run_date, when(F.weekday(run_date) == MONDAY, 3).otherwise(1))


def next_weekday(day: Column) -> Column:
    """Return the first weekday after the date, which is when its prices are reported."""
    weekday = F.weekday(day)
    return date_add(day, when(weekday >= FRIDAY, 7 - weekday).otherwise(1))


def evening_deadline(nav_date: Column) -> Column:
    """Return the cutoff, in office local time, for a price to be included in its evening report."""
    time_of_day = make_dt_interval(
        hours=lit(EVENING_RUN.hour), mins=lit(EVENING_RUN.minute)
    )
    return next_weekday(nav_date).cast("timestamp_ntz") + time_of_day


def weekday_number(day: Column) -> Column:
    """Return a sequential date index that counts only weekdays. Weekends share Friday's index."""
    whole_weeks = floor(datediff(day, lit(_REFERENCE_MONDAY)) / 7)
    return (whole_weeks * 5 + least(F.weekday(day), lit(FRIDAY))).cast("int")


def weekdays_between(start: Column, end: Column) -> Column:
    """Count the weekdays between two distinct dates, excluding both endpoints."""
    return weekday_number(date_sub(end, 1)) - weekday_number(start)


def in_date_range(day: Column, start: date | None, end: date | None) -> Column:
    """Check whether the date is in an inclusive range. ``None`` leaves that side unbounded."""
    condition = day.isNotNull()
    if start is not None:
        condition &= day >= start
    if end is not None:
        condition &= day <= end
    return condition


def local_timestamp_literal(timestamp: datetime) -> Column:
    """Convert a local datetime to a ``timestamp_ntz`` literal comparable with ``loaded_at``."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def format_report_date(day: Column) -> Column:
    """Format a date for reports, e.g. ``04/03/2022``."""
    return date_format(day, DATE_LABEL_FORMAT)
