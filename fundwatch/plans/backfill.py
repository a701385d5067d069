"""Backfill evening run results for a range of past run dates, partitioned by run date."""

from datetime import date

from pyspark.sql import DataFrame

from fundwatch.clock import list_weekdays
from fundwatch.functions.moves import Percent
from fundwatch.operators.run_dates import alert_backfill, stale_backfill
from fundwatch.rules import ALERT_THRESHOLD_PCT
from fundwatch.sources.files import overwrite_date_partitions


def backfill_alerts(
    nav: DataFrame,
    start: date,
    end: date,
    folder: str,
    threshold_pct: Percent = ALERT_THRESHOLD_PCT,
) -> DataFrame:
    """Overwrite only the alert partitions in the date range and return the full table."""
    return _overwrite_run_dates(
        alert_backfill(nav, start, end, threshold_pct), start, end, folder
    )


def backfill_stale_funds(
    nav: DataFrame, start: date, end: date, folder: str
) -> DataFrame:
    """Overwrite only the stale fund partitions in the date range and return the full table."""
    return _overwrite_run_dates(stale_backfill(nav, start, end), start, end, folder)


def _overwrite_run_dates(
    df: DataFrame, start: date, end: date, folder: str
) -> DataFrame:
    return overwrite_date_partitions(
        df, folder, "run_date", list_weekdays(start, end), order=["fund_code"]
    )
