"""Month-end prices and twelve-month returns, for all funds at once.

Unlike the daily check, these treat a row with a null value as an observation: a month whose last
value is null gets a null price instead of falling back to an earlier one.
"""

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    dayofmonth,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from fundwatch.functions.dates import is_weekday, month_start
from fundwatch.functions.moves import percent_change, rounded_percent
from fundwatch.operators.prices import observations
from fundwatch.relational import rank_descending
from fundwatch.rules import FIRST_RETURN_YEAR, PRICE_SERIES, ZERO_START_NAV

RETURN_MONTHS = 12

_FUND_MONTH = ("fund_id", "month_start")
_ROLES = ("start", "end")

# Prices have at most ten integer digits, so the sentinel is below any price and the multiplier
# exceeds any price difference.
_NULL_PRICE_SENTINEL = Decimal(-(10**10))
_DAY_MULTIPLIER = 10**11


def month_end_navs(
    nav: DataFrame,
    fund_ids: Iterable[int] | None = None,
    min_year: int = FIRST_RETURN_YEAR,
    series: str = PRICE_SERIES,
) -> DataFrame:
    """Return each month's last ``fund_id, nav_date, nav``, unless it falls on a weekend."""
    month_ends = _aggregate_month_ends(_candidates(nav, fund_ids, min_year, series))
    return month_ends.select("fund_id", "start.*").filter(is_weekday(col("nav_date")))


def return_periods(
    nav: DataFrame,
    fund_ids: Iterable[int] | None = None,
    min_year: int = FIRST_RETURN_YEAR,
    series: str = PRICE_SERIES,
) -> DataFrame:
    """Find a yearly return's ``start`` and ``end`` observations per ``fund_id, month_start``.

    The start is the month's last observation. The end is the last one on a weekday in the same
    month a year later. End observations are re-keyed to the month a year earlier, so the two are
    paired by an aggregation instead of a self-join. This also works on streaming DataFrames.
    """
    candidates = _candidates(nav, fund_ids, min_year, series)
    if not nav.isStreaming:
        # Pre-aggregate to explode fewer rows. Streams without a watermark can aggregate only once.
        candidates = _aggregate_month_ends(candidates)
    months_back = col("months_back")
    rekeyed = candidates.withColumn(
        "months_back", explode(lit([0, RETURN_MONTHS]))
    ).select(
        "fund_id",
        add_months("month_start", -months_back).alias("month_start"),
        when(months_back == 0, col("start")).alias("start"),
        when(months_back > 0, col("end")).alias("end"),
    )
    grouped = rekeyed.filter(col("month_start") >= date(min_year, 1, 1)).groupBy(
        *_FUND_MONTH
    )
    agg_func = F.max if nav.isStreaming else _observation_for_role
    return grouped.agg(*(agg_func(role).alias(role) for role in _ROLES))


def period_returns(periods: DataFrame) -> DataFrame:
    """Compute the dates, prices and ``return_pct`` for each of the ``return_periods``.

    ``reportable`` is false where the month has no observation or was last observed on a weekend.
    """
    start_nav = when(col("start.nav") == 0, ZERO_START_NAV).otherwise(col("start.nav"))
    return periods.select(
        "fund_id",
        "month_start",
        col("start.nav_date").alias("start_date"),
        col("end.nav_date").alias("end_date"),
        start_nav.alias("start_nav"),
        col("end.nav").alias("end_nav"),
        percent_change(col("end.nav"), start_nav).alias("return_pct"),
        is_weekday(col("start.nav_date")).eqNullSafe(True).alias("reportable"),
    )


def twelve_month_returns(
    nav: DataFrame,
    fund_ids: Iterable[int] | None = None,
    min_year: int = FIRST_RETURN_YEAR,
    series: str = PRICE_SERIES,
) -> DataFrame:
    """Compute the return from each of a fund's ``month_end_navs`` to the same month a year later.

    The columns are ``fund_id, start_date, end_date, start_nav, end_nav, return_pct``. A period
    that has no end yet is included with nulls.
    """
    returns = period_returns(return_periods(nav, fund_ids, min_year, series))
    return returns.filter("reportable").drop("month_start", "reportable")


def return_ranking(nav: DataFrame, min_year: int = FIRST_RETURN_YEAR) -> DataFrame:
    """Rank funds within each start month by twelve-month return, rounded to four decimals.

    Only completed periods with a positive start price are included. Equal returns share a rank.
    """
    start_nav = col("start.nav")
    end_nav = col("end.nav")
    return_pct = rounded_percent(end_nav - start_nav, start_nav, decimals=4).alias(
        "return_pct"
    )
    returns = (
        return_periods(nav, min_year=min_year)
        .filter(
            is_weekday(col("start.nav_date")) & (start_nav > 0) & end_nav.isNotNull()
        )
        .select("month_start", "fund_id", return_pct)
    )
    return rank_descending(returns, "month_start", "return_pct").select(
        *returns.columns,
        col("rank").alias("return_rank"),
        col("group_size").alias("peer_count"),
    )


def _candidates(
    nav: DataFrame, fund_ids: Iterable[int] | None, min_year: int, series: str
) -> DataFrame:
    """Return each observation as a candidate ``start`` and, on weekdays, a candidate ``end``.

    Callers keep the last of each. Observations sort by date and then by value, nulls first.
    """
    rows = observations(nav, start=date(min_year, 1, 1), series=series)
    if fund_ids is not None:
        rows = rows.filter(col("fund_id").isin(list(fund_ids)))
    nav_date = col("nav_date")
    observation = struct("nav_date", "nav")
    return rows.select(
        "fund_id",
        month_start(nav_date).alias("month_start"),
        observation.alias("start"),
        when(is_weekday(nav_date), observation).alias("end"),
    )


def _aggregate_month_ends(candidates: DataFrame) -> DataFrame:
    """Return the last ``start`` and ``end`` for each fund and month.

    Taking the max of a struct forces a sort aggregate, while a number allows a hash aggregate. Day
    and price are therefore packed into one numeric key, used only for ordering and never unpacked.
    """
    nav_date = col("start.nav_date")
    price = col("start.nav")
    scaled_day = (dayofmonth(nav_date) * _DAY_MULTIPLIER).cast("decimal(13, 0)")
    with_sort_key = candidates.withColumn(
        "order", scaled_day + coalesce(price, lit(_NULL_PRICE_SENTINEL))
    )

    def get_last_observation(role: str) -> Column:
        is_eligible = lit(True) if role == "start" else is_weekday(nav_date)
        latest_date = F.max(when(is_eligible, nav_date)).alias("nav_date")
        nav = max_by(price, when(is_eligible, col("order"))).alias("nav")
        return when(latest_date.isNotNull(), struct(latest_date, nav)).alias(role)

    return with_sort_key.groupBy(*_FUND_MONTH).agg(*map(get_last_observation, _ROLES))


def _observation_for_role(role: str) -> Column:
    """Return a group's single ``role`` observation or null, aggregating by field to avoid a sort."""
    nav_date, nav = (
        F.max(f"{role}.{name}").alias(name) for name in ("nav_date", "nav")
    )
    return when(nav_date.isNotNull(), struct(nav_date, nav))
