"""Daily price monitoring: changes, threshold alerts, latest prices and stale funds.

Price change DataFrames have the columns ``fund_code, nav_date, nav, prev_nav, change_label``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    max_by,
    struct,
    when,
)

from fundwatch.clock import subtract_months
from fundwatch.functions.amounts import format_currency
from fundwatch.functions.codes import id_to_code
from fundwatch.functions.dates import format_report_date
from fundwatch.functions.moves import Percent, change_label, is_breach
from fundwatch.operators.prices import day_pairs
from fundwatch.rules import (
    ALERT_THRESHOLD_PCT,
    FRESH_DATES,
    LOOK_BACK_MONTHS,
    PRICE_SERIES,
)

DISPLAYED_PRICES = ("nav", "prev_nav", "current_nav")


def pairs_to_changes(pairs: DataFrame) -> DataFrame:
    """Convert ``prices.day_pairs`` to changes, treating a missing previous price as no change."""
    return _with_change_label(
        pairs.select(
            id_to_code(col("fund_id")).alias("fund_code"),
            "nav_date",
            "nav",
            coalesce("prev_nav", "nav").alias("prev_nav"),
        )
    )


def nav_changes(
    nav: DataFrame,
    as_of: date,
    months: int = LOOK_BACK_MONTHS,
    series: str = PRICE_SERIES,
) -> DataFrame:
    """Return each price in the look-back window with the previous day's price and a percent label.

    "Previous" is the previous *calendar* day, so a Monday is compared with Sunday and never with
    Friday. ``quality.missed_moves`` detects the changes this rule misses.
    """
    return pairs_to_changes(
        day_pairs(nav, subtract_months(as_of, months), as_of, series)
    )


def nav_breaches(
    changes: DataFrame, threshold_pct: Percent = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Return the changes at or above the threshold."""
    return changes.filter(is_breach(col("nav"), col("prev_nav"), threshold_pct))


def latest_nav(changes: DataFrame) -> DataFrame:
    """Return the latest change for each fund."""
    latest_cols = [max_by(name, "nav_date").alias(name) for name in ("nav", "prev_nav")]
    return _with_change_label(
        changes.groupBy("fund_code").agg(
            F.max("nav_date").alias("nav_date"), *latest_cols
        )
    )


def latest_changes(nav: DataFrame, as_of: date) -> DataFrame:
    """Build the evening check's snapshot: each fund's latest change in the look-back window.

    A price on the report date is always the fund's latest, so both the alerts and the stale funds
    can be derived from this snapshot.
    """
    return latest_nav(nav_changes(nav, as_of))


def latest_breach(
    changes: DataFrame, threshold_pct: Percent = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Return each fund's latest breach, even if later changes were below the threshold."""
    return latest_nav(nav_breaches(changes, threshold_pct))


def nav_alerts(
    changes: DataFrame, as_of: date, threshold_pct: Percent = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Return the breaches on the report date."""
    return nav_breaches(changes.filter(col("nav_date") == as_of), threshold_pct)


def latest_dates(snapshot: DataFrame, count: int = FRESH_DATES) -> DataFrame:
    """Return the ``count`` most recent distinct values of ``nav_date``."""
    return snapshot.select("nav_date").distinct().orderBy(desc("nav_date")).limit(count)


def stale_funds(snapshot: DataFrame, fresh_dates: int = FRESH_DATES) -> DataFrame:
    """Return ``fund_code, nav_date`` for funds whose last price is not on one of the latest dates.

    Staleness is relative to other funds rather than a calendar, so market holidays do not cause
    false positives. ``snapshot`` must have one row per fund.
    """
    return stale_prices(snapshot, fresh_dates).select("fund_code", "nav_date")


def stale_prices(snapshot: DataFrame, fresh_dates: int = FRESH_DATES) -> DataFrame:
    """Return the full snapshot rows of the ``stale_funds``."""
    # Safe to broadcast: at most fresh_dates rows, regardless of the number of funds.
    recent_dates = broadcast(latest_dates(snapshot, fresh_dates))
    return snapshot.join(recent_dates, "nav_date", "left_anti").select(
        *snapshot.columns
    )


def with_freshness(
    snapshot: DataFrame, fresh_dates: int = FRESH_DATES, months: int = LOOK_BACK_MONTHS
) -> DataFrame:
    """Add ``status``: ``fresh``, ``stale``, or ``silent`` if older than the look-back window."""
    recent_dates = latest_dates(snapshot, fresh_dates)
    cutoffs = recent_dates.agg(
        struct(
            add_months(F.max("nav_date"), -months).alias("window_start"),
            F.min("nav_date").alias("fresh_from"),
        )
    ).scalar()
    status = (
        when(col("nav_date") < col("limits.window_start"), "silent")
        .when(col("nav_date") >= col("limits.fresh_from"), "fresh")
        .otherwise("stale")
    )
    return (
        snapshot.withColumn("limits", cutoffs)
        .withColumn("status", status)
        .drop("limits")
    )


def format_navs(
    table: DataFrame, columns: Sequence[str] = DISPLAYED_PRICES
) -> DataFrame:
    """Format price columns as currency strings. Apply this last, as strings cannot be summed."""
    price_cols = [name for name in columns if name in table.columns]
    return table.withColumns({name: format_currency(col(name)) for name in price_cols})


def report_summary(
    stale: DataFrame, as_of: date, threshold_pct: Percent = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Return the evening report's one-row summary: date label, threshold and stale count."""
    return stale.agg(F.count("*").alias("stale_count")).select(
        format_report_date(lit(as_of)).alias("as_of_label"),
        lit(threshold_pct).alias("threshold_pct"),
        "stale_count",
    )


def _with_change_label(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("change_label", change_label(col("nav"), col("prev_nav")))
