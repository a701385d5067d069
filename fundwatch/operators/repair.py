"""Repair the price history: apply corrections, reject invalid prices and forward-fill gaps.

Both steps use windows over one row per fund and day, so partitions are bounded by the day count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_sub,
    explode,
    isnull,
    lag,
    last,
    lead,
    least,
    sequence,
    struct,
    when,
)

from fundwatch.functions.dates import is_weekday
from fundwatch.functions.moves import Percent, is_spike
from fundwatch.operators.prices import corrected_prices, fund_history_window
from fundwatch.rules import ALERT_THRESHOLD_PCT, LOOK_BACK_MONTHS

NOT_POSITIVE, SPIKE = "not positive", "spike"

# Subtracting months from a 31st may clamp the date by up to this many days in a shorter month.
_MONTH_END_SLACK = 3


def validate_prices(
    nav: DataFrame,
    threshold_pct: Percent = ALERT_THRESHOLD_PCT,
    reversion_pct: Percent = 1,
) -> DataFrame:
    """Return ``corrected_prices`` with a rejection ``reason``, which is null for valid prices.

    A spike is ``threshold_pct`` away from both ``before_nav`` and ``after_nav``, which lie within
    ``reversion_pct`` of each other. These are the fund's nearest positive prices, rejected or not.
    """
    price = col("nav")
    # Sort non-positive prices first so that a fund's positive prices are adjacent.
    fund_window = Window.partitionBy("fund_id").orderBy(price > 0, "nav_date")
    positive_price = when(price > 0, price)
    neighbour_cols = {
        "before_nav": lag(positive_price).over(fund_window),
        "after_nav": when(price > 0, lead(positive_price).over(fund_window)),
    }
    is_price_spike = is_spike(
        col("before_nav"), price, col("after_nav"), threshold_pct, reversion_pct
    )
    reason = when(price <= 0, NOT_POSITIVE).when(is_price_spike, SPIKE)
    return (
        corrected_prices(nav).withColumns(neighbour_cols).withColumn("reason", reason)
    )


def forward_fill_weekday_prices(
    validated: DataFrame, months: int = LOOK_BACK_MONTHS
) -> DataFrame:
    """Forward-fill the materialised output of ``validate_prices`` over weekdays.

    The columns are ``fund_id, value_date, nav, source_date, status``. Each weekday takes the fund's
    latest valid price, including weekend prices, if it is at most ``months`` old. The output ends
    at the latest price date of any fund. The status is ``published`` for the day's own price,
    ``replaced`` if that was rejected, and ``carried`` if there was none.
    """
    fund_window = fund_history_window()
    value_date = col("value_date")
    source_date = col("source.nav_date")
    valid_price = when(isnull("reason"), struct("nav_date", "nav"))
    # Each row covers the days until the fund's next row, so no date is generated twice.
    intervals = validated.withColumns(
        {
            "source": last(valid_price, ignorenulls=True).over(fund_window),
            "last_day": date_sub(lead("nav_date").over(fund_window), 1),
        }
    )
    expiry = date_add(add_months(source_date, months), _MONTH_END_SLACK)
    last_day = least("last_day", expiry, validated.select(F.max("nav_date")).scalar())
    status = when(value_date == source_date, "published").when(
        value_date == col("nav_date"), "replaced"
    )
    return (
        intervals.withColumn("last_day", last_day)
        .filter("source IS NOT NULL AND nav_date <= last_day")
        .withColumn("value_date", explode(sequence("nav_date", "last_day")))
        .filter(
            is_weekday(value_date) & (add_months(value_date, -months) <= source_date)
        )
        .select(
            "fund_id",
            "value_date",
            "source.nav",
            source_date.alias("source_date"),
            status.otherwise("carried").alias("status"),
        )
    )
