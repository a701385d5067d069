"""Data quality checks for price history issues that the daily check cannot detect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lag,
    lead,
    row_number,
    struct,
    try_divide,
    when,
)

from fundwatch.functions.dates import weekdays_between
from fundwatch.functions.moves import Percent, is_breach, is_spike, percent_change
from fundwatch.operators.prices import (
    FUND_DAY_KEYS,
    daily_prices,
    first_loaded_price_agg,
    fund_history_window,
    price_histories,
    price_rows,
    with_previous_price,
)
from fundwatch.rules import (
    ALERT_THRESHOLD_PCT,
    NET_ASSETS_SERIES,
    PRICE_SERIES,
    UNITS_SERIES,
)


def missed_moves(
    nav: DataFrame, threshold_pct: Percent = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Find breaches across weekends, holidays and gaps, where the previous day has no price."""
    price = col("nav")
    return (
        with_previous_price(daily_prices(nav))
        .withColumn("gap_days", datediff("nav_date", "prev_date"))
        .filter((col("gap_days") > 1) & (price > 0))
        .filter(is_breach(price, col("prev_nav"), threshold_pct))
        .select("fund_id", "nav_date", "prev_date", "gap_days", "nav", "prev_nav")
    )


def nav_gaps(nav: DataFrame) -> DataFrame:
    """Find gaps of one or more weekdays, holidays included, between a fund's consecutive prices."""
    missing_weekdays = weekdays_between(col("prev_date"), col("nav_date"))
    return (
        with_previous_price(daily_prices(nav))
        .select(
            "fund_id",
            col("prev_date").alias("last_before"),
            col("nav_date").alias("first_after"),
            missing_weekdays.alias("missing_weekdays"),
        )
        .filter(col("missing_weekdays") > 0)
    )


def frozen_navs(nav: DataFrame, min_prices: int = 5) -> DataFrame:
    """Find runs of at least ``min_prices`` equal prices: funds that report but are not revalued."""
    fund_window = fund_history_window()
    price = col("nav")
    is_run_start = col("opens")
    is_run_end = col("closes")
    boundary_cols = {
        "position": row_number().over(fund_window).cast("bigint"),
        "opens": ~price.eqNullSafe(lag(price).over(fund_window)),
        "closes": ~price.eqNullSafe(lead(price).over(fund_window)),
    }

    def get_run_start_value(col_name: str) -> Column:
        return when(is_run_start, col(col_name)).otherwise(
            lag(col_name).over(fund_window)
        )

    # Most runs are one price long, so grouping by run would hold nearly every price in memory.
    # Instead, keep only the first and last row of each run and read the first with lag().
    return (
        price_histories(nav)
        .withColumns(boundary_cols)
        .filter(
            is_run_start != is_run_end if min_prices > 1 else is_run_start | is_run_end
        )
        .select(
            "fund_id",
            get_run_start_value("nav_date").alias("start_date"),
            col("nav_date").alias("end_date"),
            (col("position") - get_run_start_value("position") + 1).alias(
                "price_count"
            ),
            price,
            is_run_end,
        )
        .filter(is_run_end & (col("price_count") >= min_prices))
        .drop("closes")
    )


def nav_spikes(
    nav: DataFrame,
    threshold_pct: Percent = ALERT_THRESHOLD_PCT,
    reversion_pct: Percent = 1,
) -> DataFrame:
    """Find likely pricing errors: prices far from both neighbours, which are nearly equal."""
    fund_window = fund_history_window()
    prev_price = col("before_nav")
    price = col("nav")
    next_price = col("after_nav")
    return (
        daily_prices(nav)
        .select(
            *FUND_DAY_KEYS,
            lag("nav").over(fund_window).alias("before_nav"),
            "nav",
            lead("nav").over(fund_window).alias("after_nav"),
        )
        .filter(is_spike(prev_price, price, next_price, threshold_pct, reversion_pct))
    )


def loaded_values(nav: DataFrame) -> DataFrame:
    """Return each distinct value per fund and day, with its ``first_load`` and ``last_load``."""
    return (
        price_rows(nav)
        .groupBy(*FUND_DAY_KEYS, "nav")
        .agg(
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
        )
    )


def nav_restatements(nav: DataFrame) -> DataFrame:
    """Find prices that were loaded with conflicting values.

    Reports use the largest value, so ``correction_hidden`` flags a downward correction that they
    ignore. Ties on load time are resolved in favour of the largest value.
    """
    return (
        loaded_values(nav)
        .groupBy(*FUND_DAY_KEYS)
        .agg(
            count("*").alias("value_count"),
            first_loaded_price_agg("first_load").alias("first_nav"),
            F.max(struct("last_load", "nav"))["nav"].alias("last_nav"),
            F.max("nav").alias("max_nav"),
        )
        .filter(col("value_count") > 1)
        .withColumn("correction_hidden", col("last_nav") < col("max_nav"))
    )


def nav_consistency(nav: DataFrame, tolerance_pct: float = 0.01) -> DataFrame:
    """Find prices that differ from the same day's net assets divided by the units issued.

    This is the only check that does not compare across days, so it also catches a price that is
    wrong from the start, stays wrong, or is off by less than the alert threshold.

    Only days on which a fund also sent positive net assets and units can be checked, and most funds
    send those far less often than prices. An unflagged price is therefore not necessarily correct.
    """
    series_by_col = {
        "nav": PRICE_SERIES,
        "net_assets": NET_ASSETS_SERIES,
        "units": UNITS_SERIES,
    }
    series = col("series")
    return (
        nav.filter(series.isin(*series_by_col.values()))
        .dropna(subset=FUND_DAY_KEYS)
        .groupBy(*FUND_DAY_KEYS)
        .agg(
            *[
                F.max(when(series == code, col("nav"))).alias(name)
                for name, code in series_by_col.items()
            ]
        )
        .filter((col("net_assets") > 0) & (col("units") > 0))
        .withColumn(
            "implied_nav", try_divide(col("net_assets").cast("double"), "units")
        )
        .withColumn("difference_pct", percent_change(col("nav"), col("implied_nav")))
        .filter(F.abs("difference_pct") > tolerance_pct)
    )
