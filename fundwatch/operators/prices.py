"""Derive unit prices from raw nav rows: the first step of every price operator.

The nav table may hold any number of rows for one fund and day. A fund's *price* for a day is the
maximum of their values. That maximum is computed map-side, so a fund that is resent all day is
reduced to one row per day, and per-fund window partitions are bounded by the number of days.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    desc,
    explode,
    lag,
    lit,
    struct,
    when,
)

from fundwatch.clock import previous_day, subtract_months
from fundwatch.functions.codes import id_to_code, equals_exactly
from fundwatch.functions.dates import local_timestamp_literal, in_date_range
from fundwatch.relational import prepare_for_shuffle
from fundwatch.rules import LOOK_BACK_MONTHS, PRICE_SERIES

FUND_DAY_KEYS = ["fund_id", "nav_date"]


def filter_loaded_by(nav: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the nav rows loaded at or before ``cutoff``, given in the office's local time."""
    return nav.filter(col("loaded_at") <= local_timestamp_literal(cutoff))


def observations(
    nav: DataFrame,
    start: date | None = None,
    end: date | None = None,
    series: str = PRICE_SERIES,
) -> DataFrame:
    """Return the rows of one series with a fund id and a date in range, including null values."""
    return nav.filter(
        equals_exactly(col("series"), series)
        & col("fund_id").isNotNull()
        & in_date_range(col("nav_date"), start, end)
    )


def price_rows(
    nav: DataFrame,
    start: date | None = None,
    end: date | None = None,
    series: str = PRICE_SERIES,
) -> DataFrame:
    """Return the ``observations`` with a non-null value, including duplicates and corrections."""
    return observations(nav, start, end, series).filter(col("nav").isNotNull())


def daily_prices(
    nav: DataFrame,
    start: date | None = None,
    end: date | None = None,
    series: str = PRICE_SERIES,
) -> DataFrame:
    """Return ``fund_id, nav_date, nav`` with one row per fund and priced day."""
    return largest_per_day(price_rows(nav, start, end, series))


def largest_per_day(rows: DataFrame) -> DataFrame:
    """Deduplicate ``price_rows`` to ``fund_id, nav_date, nav``, keeping the maximum value."""
    return rows.groupBy(*FUND_DAY_KEYS).agg(F.max("nav").alias("nav"))


def price_histories(nav: DataFrame) -> DataFrame:
    """Return all ``daily_prices`` in partitions of bounded size for ``fund_history_window``.

    The rows are counted first, and only skewed funds are pre-aggregated before the shuffle. The
    others are deduplicated in the sort that the window needs anyway.
    """
    rows, num_partitions = prepare_for_shuffle(
        price_rows(nav).select(*FUND_DAY_KEYS, "nav"), "fund_id", largest_per_day
    )
    dedup_window = Window.partitionBy("fund_id").orderBy("nav_date", desc("nav"))
    return (
        rows.repartition(num_partitions, "fund_id")
        .withColumn("date_before", lag("nav_date").over(dedup_window))
        .filter("date_before IS DISTINCT FROM nav_date")
        .drop("date_before")
    )


def corrected_prices(nav: DataFrame, end: date | None = None) -> DataFrame:
    """Like ``daily_prices``, but keep the last loaded value, so downward corrections apply.

    Ties on load time are resolved in favour of the largest value.
    """
    last_loaded = F.max(struct("loaded_at", "nav"))["nav"]
    return (
        price_rows(nav, end=end).groupBy(*FUND_DAY_KEYS).agg(last_loaded.alias("nav"))
    )


def expand_to_next_day(rows: DataFrame) -> DataFrame:
    """Emit each row twice: as ``nav`` on its own date, and as ``prev_nav`` on the next day.

    Grouping the result by fund and date deduplicates it and pairs each day with the previous one in
    a single aggregation, without a self-join or a sort.
    """
    shift = col("shift")
    shifted = rows.withColumn("shift", explode(array(lit(0), lit(1))))
    return shifted.withColumns(
        {
            "nav_date": date_add("nav_date", shift),
            "nav": when(shift == 0, col("nav")),
            "prev_nav": when(shift == 1, col("nav")),
        }
    ).drop("shift")


def day_pairs(
    nav: DataFrame,
    start: date | None = None,
    end: date | None = None,
    series: str = PRICE_SERIES,
) -> DataFrame:
    """Return ``daily_prices`` with ``prev_nav``: the previous calendar day's price, or null."""
    return (
        expand_to_next_day(price_rows(nav, start and previous_day(start), end, series))
        .filter(in_date_range(col("nav_date"), start, end))
        .groupBy(*FUND_DAY_KEYS)
        .agg(F.max("nav").alias("nav"), F.max("prev_nav").alias("prev_nav"))
        .filter(col("nav").isNotNull())
    )


def fund_history_window() -> WindowSpec:
    """Return a per-fund window ordered by date. Use on one row per fund and day, never raw rows."""
    return Window.partitionBy("fund_id").orderBy("nav_date")


def with_previous_price(prices: DataFrame) -> DataFrame:
    """Add ``prev_date`` and ``prev_nav``: the fund's previous price, regardless of its age."""
    fund_window = fund_history_window()
    return prices.withColumns(
        {
            "prev_date": lag("nav_date").over(fund_window),
            "prev_nav": lag("nav").over(fund_window),
        }
    )


def latest_price_agg() -> Column:
    """Aggregate ``price_rows`` to the price on the group's latest date."""
    return F.max(struct("nav_date", "nav"))["nav"]


def first_loaded_price_agg(load_time_col: str) -> Column:
    """Aggregate ``price_rows`` to the first loaded value, taking the largest on ties."""
    return -F.min(struct(load_time_col, (-col("nav")).alias("negated")))["negated"]


def latest_price_per_fund(rows: DataFrame) -> DataFrame:
    """Return ``fund_code, nav_date, nav`` for each fund's latest price in ``price_rows``."""
    return (
        rows.groupBy("fund_id")
        .agg(F.max("nav_date").alias("nav_date"), latest_price_agg().alias("nav"))
        .select(id_to_code(col("fund_id")).alias("fund_code"), "nav_date", "nav")
        # A join would infer this filter only on its own branch of the plan, causing a second scan.
        .filter(col("fund_code").isNotNull())
    )


def latest_prices(
    nav: DataFrame,
    as_of: date,
    months: int = LOOK_BACK_MONTHS,
    series: str = PRICE_SERIES,
) -> DataFrame:
    """Return the snapshot: each fund's latest ``fund_code, nav_date, nav`` in the look-back window.

    Funds with no price in that window are omitted.
    """
    return latest_price_per_fund(
        price_rows(nav, subtract_months(as_of, months), as_of, series)
    )
