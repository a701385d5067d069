"""Valuation of client fund holdings using prices from the pricing system.

The join key is the holding's fund code, which must exactly match the fund id as a string.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)

from fundwatch.clock import list_weekdays
from fundwatch.functions.amounts import sum_amounts, is_value_within_tolerance
from fundwatch.functions.codes import id_to_code
from fundwatch.functions.dates import is_weekday
from fundwatch.operators.positions import (
    ClientIds,
    filter_by_clients,
    with_watchlist_flag,
)
from fundwatch.operators.prices import latest_price_agg, price_rows
from fundwatch.relational import lookup, union_all


def units_held(holdings: DataFrame) -> DataFrame:
    """Aggregate investments into total ``units`` and ``booked_value`` per client and fund."""
    group_keys = ["client_id", "fund_code"]
    return (
        holdings.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            sum_amounts("qtdcotas").alias("units"),
            sum_amounts("valorcorrigido").alias("booked_value"),
        )
    )


def holdings_revaluation(
    holdings: DataFrame, snapshot: DataFrame, tolerance: int = 1
) -> DataFrame:
    """Revalue each holding at its fund's latest price and compare it with the booked value.

    ``status`` is ``agrees`` if the values are within ``tolerance`` (in currency units),
    ``differs`` if they are not, and ``unpriced`` if the fund has no price.
    """
    units, price = col("units"), col("nav")
    status = (
        when(price.isNull(), "unpriced")
        .when(
            is_value_within_tolerance(
                units, price, col("booked_value"), lit(tolerance)
            ),
            "agrees",
        )
        .otherwise("differs")
    )
    positions = units_held(holdings)
    return lookup(positions, snapshot, "fund_code", "left").select(
        *positions.columns,
        "nav_date",
        "nav",
        (units.cast("double") * price.cast("double")).alias("market_value"),
        status.alias("status"),
    )


def alert_client_impact(
    alerts: DataFrame, holdings: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Compute every holder's gain or loss in each fund with an alert, and add a watchlist flag."""
    price_change = (col("nav") - col("prev_nav")).cast("double")
    impact = (
        lookup(holdings.filter(col("client_id").isNotNull()), alerts, "fund_code")
        .groupBy("client_id", "fund_code")
        .agg(sum_amounts("qtdcotas").alias("units"), F.max(price_change).alias("move"))
        .withColumn("value_change", col("units").cast("double") * col("move"))
        .drop("move")
    )
    return with_watchlist_flag(impact, watchlist)


def forward_fill_prices(nav: DataFrame, start: date, end: date) -> DataFrame:
    """Return ``fund_code, value_date, nav`` for each weekday, forward-filled with no age limit.

    Each fund's history up to ``start`` is pre-aggregated to one row before the shuffle.
    """
    valid_from = greatest(col("nav_date"), lit(start)).alias("valid_from")
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("fund_id").orderBy("valid_from")
    )
    return (
        price_rows(nav, end=end)
        .groupBy("fund_id", valid_from)
        .agg(latest_price_agg().alias("nav"))
        .withColumn("valid_to", coalesce(date_sub(next_valid_from, 1), lit(end)))
        .select(
            id_to_code(col("fund_id")).alias("fund_code"),
            explode(sequence("valid_from", "valid_to")).alias("value_date"),
            "nav",
        )
        .filter(is_weekday(col("value_date")))
    )


def client_value_history(
    holdings: DataFrame, nav: DataFrame, clients: ClientIds, start: date, end: date
) -> DataFrame:
    """Value each client's current holdings at historical prices for each weekday in the range.

    ``unpriced_funds`` counts the client's funds with no price yet, which are excluded from the sum.
    """
    positions = units_held(
        filter_by_clients(holdings.filter(col("qtdcotas").isNotNull()), clients)
    )
    value = col("units").cast("double") * col("nav").cast("double")
    valuations = lookup(
        positions, forward_fill_prices(nav, start, end), "fund_code"
    ).select("client_id", "value_date", value.alias("value"))
    date_spine = (
        positions.groupBy("client_id")
        .agg(count("*").alias("funds"))
        .withColumn(
            "value_date", explode(lit(list_weekdays(start, end)).cast("array<date>"))
        )
    )
    return (
        union_all([valuations, date_spine])
        .groupBy("client_id", "value_date")
        .agg(
            zeroifnull(F.sum("value")).alias("market_value"),
            count("value").alias("priced_funds"),
            (F.max("funds") - count("value")).alias("unpriced_funds"),
        )
    )
