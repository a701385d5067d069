"""Date helpers for job arguments. See ``functions.dates`` for the Column equivalents."""

from calendar import MONDAY, SATURDAY, monthrange
from datetime import date, datetime, timedelta

from fundwatch.rules import RUN_STAMP_FORMAT


def report_date(run_date: date) -> date:
    """Return the day before the run date, or Friday for a Monday run. Holidays are ignored."""
    return run_date - timedelta(days=3 if run_date.weekday() == MONDAY else 1)


def format_run_timestamp(run_time: datetime) -> str:
    """Format a run timestamp for use in output paths, e.g. ``14-03-2022_17-00``."""
    return run_time.strftime(RUN_STAMP_FORMAT)


def previous_day(day: date) -> date:
    """Return the previous calendar day."""
    return day - timedelta(days=1)


def subtract_months(day: date, months: int) -> date:
    """Subtract calendar months from a date, clamping to the last day of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    month = month_index + 1
    return date(year, month, min(day.day, monthrange(year, month)[1]))


def list_weekdays(start: date, end: date) -> list[date]:
    """Return all weekdays (Monday to Friday) from ``start`` to ``end``, inclusive."""
    days = (start + timedelta(days=offset) for offset in range((end - start).days + 1))
    return [day for day in days if day.weekday() < SATURDAY]
