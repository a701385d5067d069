"""Fund flows and holdings reconciliation, derived from each fund's issued units."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lag,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from fundwatch.clock import subtract_months
from fundwatch.functions.amounts import zero_if_null, sum_amounts
from fundwatch.functions.codes import equals_exactly
from fundwatch.functions.dates import month_start
from fundwatch.operators.prices import (
    FUND_DAY_KEYS,
    fund_history_window,
    latest_price_per_fund,
    price_rows,
)
from fundwatch.rules import LOOK_BACK_MONTHS, PRICE_SERIES, UNITS_SERIES

MONEY = DecimalType(38, 2)


def fund_sizes(nav: DataFrame) -> DataFrame:
    """Return ``fund_id, nav_date, price, units`` where price is positive and units non-negative.

    Uses the daily maximum of each series. Both series are read in a single scan, without a join.
    """
    is_price, is_units = (
        equals_exactly(col("series"), s) for s in (PRICE_SERIES, UNITS_SERIES)
    )
    return (
        nav.filter(is_price | is_units)
        .dropna(subset=FUND_DAY_KEYS)
        .groupBy(*FUND_DAY_KEYS)
        .agg(
            F.max(when(is_price, col("nav"))).alias("price"),
            F.max(when(is_units, col("nav"))).alias("units"),
        )
        .filter("price > 0 AND units >= 0")
    )


def fund_flows(nav: DataFrame) -> DataFrame:
    """Break down each fund's monthly change in assets into inflow, outflow and price gain.

    For consecutive ``fund_sizes`` rows, regardless of the gap, the flow is the change in units
    times the later price, and the price gain is the earlier units times the change in price. Both
    are attributed to the later month. Thus ``opening_assets + inflow - outflow + price_gain``
    equals ``closing_assets``, the opening balance of the fund's next month. All 16 decimal places
    are preserved until each sum is rounded to cents.
    """
    price = col("price")
    units = col("units")
    nav_date = col("nav_date")
    lag_cols = {
        f"prev_{name}": lag(name).over(fund_history_window())
        for name in ("price", "units")
    }
    prev_price, prev_units = map(col, lag_cols)
    flow = (units - prev_units) * price
    amounts = {
        "opening_assets": min_by(prev_units * prev_price, nav_date),
        "inflow": F.sum(when(units > prev_units, flow)),
        "outflow": -F.sum(when(units < prev_units, flow)),
        "price_gain": F.sum(prev_units * (price - prev_price)),
        "closing_assets": max_by(units * price, nav_date),
    }
    return (
        fund_sizes(nav)
        .withColumns(lag_cols)
        .filter(prev_price.isNotNull())
        .groupBy("fund_id", month_start(nav_date).alias("month_start"))
        .agg(*(_round_to_cents(amount).alias(name) for name, amount in amounts.items()))
    )


def unit_reconciliation(
    nav: DataFrame, holdings: DataFrame, as_of: date, months: int = LOOK_BACK_MONTHS
) -> DataFrame:
    """Return issued units, held units and the largest holder for each fund code in either system.

    ``held_units`` includes rows with a null client id. A holder is a client with positive total
    units; ties for the largest are broken by lowest id. ``status`` is ``over_held`` if held units
    exceed issued units, ``covered`` if they do not, and ``unknown`` if the fund reported no units
    in the look-back window.
    """
    reported = price_rows(nav, subtract_months(as_of, months), as_of, UNITS_SERIES)
    issued = latest_price_per_fund(reported).toDF(
        "fund_code", "issued_date", "issued_units"
    )

    units = col("units")
    is_holder = col("client_id").isNotNull() & (units > 0)
    top_holder = F.min(when(is_holder, struct((-units).alias("negated"), "client_id")))
    fund_holdings = (
        holdings.filter("fund_code IS NOT NULL")
        .groupBy("fund_code", "client_id")
        .agg(sum_amounts("qtdcotas").alias("units"))
        .groupBy("fund_code")
        .agg(
            F.sum(units).alias("held"),
            count_if(is_holder).alias("holders"),
            top_holder.alias("top"),
        )
    )
    held_units = zero_if_null(col("held"))
    status = (
        when(isnull("issued_units"), "unknown")
        .when(held_units > col("issued_units"), "over_held")
        .otherwise("covered")
    )
    return issued.join(fund_holdings, "fund_code", "full").select(
        *issued.columns,
        held_units.alias("held_units"),
        zero_if_null(col("holders")).alias("holder_count"),
        col("top.client_id").alias("top_client_id"),
        (-col("top.negated")).alias("top_units"),
        status.alias("status"),
    )


def _round_to_cents(amount: Column) -> Column:
    return zero_if_null(F.round(amount, 2)).cast(MONEY)
