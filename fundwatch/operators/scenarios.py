"""Historical simulation: estimate losses by applying past daily returns to current fund holdings.

Each weekday is a *scenario*. A fund's scenario return is the change in its latest positive price,
regardless of age, since the previous weekday, so weekend moves are attributed to Monday.

Scenarios are batched into blocks, as the columns of one row. That keeps the sums in Spark's hash
aggregation, which computes partial sums before the shuffle and so avoids skew from a client who
holds every fund or a fund that every client holds.
"""

from datetime import date, timedelta
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    date_sub,
    element_at,
    flatten,
    floor,
    greatest,
    lag,
    lead,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from fundwatch.clock import subtract_months, list_weekdays
from fundwatch.functions.amounts import sum_amounts, sum_amounts_if
from fundwatch.functions.codes import id_to_code
from fundwatch.functions.dates import weekday_number
from fundwatch.functions.moves import Percent, relative_change
from fundwatch.operators.prices import corrected_prices, fund_history_window
from fundwatch.relational import lookup

SCENARIO_MONTHS = 12
CONFIDENCE_PCT = 95

_BLOCK_SIZE = 32


def value_at_risk(
    holdings: DataFrame,
    nav: DataFrame,
    as_of: date,
    months: int = SCENARIO_MONTHS,
    confidence_pct: Percent = CONFIDENCE_PCT,
) -> DataFrame:
    """Compute each client's one-day ``value_at_risk`` and ``expected_shortfall`` on booked values.

    The scenarios are the weekdays of the ``months`` through ``as_of``. The tail is the worst
    ``100 - confidence_pct`` percent of them, rounded up. Value at risk is the smallest tail loss
    and expected shortfall is the mean; both are negative if all tail scenarios are gains.

    ``modelled_value`` is what the client holds in funds with any positive price by ``as_of``.
    The rest, ``unmodelled_value``, is assumed to have zero return. Rows with a null client or
    value are dropped.
    """
    scenario_dates = list_weekdays(
        subtract_months(as_of, months) + timedelta(days=1), as_of
    )
    tail_size = ceil(len(scenario_dates) * (100 - Fraction(str(confidence_pct))) / 100)
    if not 1 <= tail_size <= len(scenario_dates):
        raise ValueError(
            "There must be a scenario, and a confidence from 0 to below 100"
        )

    positions = (
        holdings.dropna(subset=["client_id", "valorcorrigido"])
        .groupBy("client_id", "fund_code")
        .agg(F.sum("valorcorrigido").alias("value"))
    )
    value = col("value")
    is_modelled = col("place").isNotNull()
    losses = (
        F.sum(-value.cast("double") * col("moves.returns")[i])
        for i in range(_BLOCK_SIZE)
    )
    block_losses = (
        lookup(
            positions,
            _build_return_blocks(nav, scenario_dates[0], scenario_dates[-1], as_of),
            "fund_code",
            "left",
        )
        .select(
            "client_id", "value", posexplode_outer("blocks").alias("place", "moves")
        )
        .groupBy("client_id", col("moves.block").alias("block"))
        .agg(
            sum_amounts_if(col("place") == 0, value).alias("modelled_value"),
            sum_amounts_if(~is_modelled, value).alias("unmodelled_value"),
            array(*losses).alias("losses"),
        )
    )

    # Trim the partial last block, and zero-pad for blocks where none of a client's funds was priced.
    trimmed_losses = F.slice(
        "losses", 1, len(scenario_dates) - col("block") * _BLOCK_SIZE
    )
    known_losses = flatten(collect_list(trimmed_losses))
    padded_losses = concat(
        known_losses, array_repeat(lit(0.0), len(scenario_dates) - size(known_losses))
    )
    per_client = block_losses.groupBy("client_id").agg(
        *(
            sum_amounts(name).alias(name)
            for name in ("modelled_value", "unmodelled_value")
        ),
        F.slice(sort_array(padded_losses, asc=False), 1, tail_size).alias("worst"),
    )
    risk_measures = {
        "value_at_risk": element_at("worst", -1),
        "expected_shortfall": aggregate("worst", lit(0.0), lambda acc, x: acc + x)
        / tail_size,
    }
    return per_client.withColumns(risk_measures).drop("worst")


def _build_return_blocks(
    nav: DataFrame, start: date, end: date, as_of: date
) -> DataFrame:
    """Return ``fund_code, blocks`` per priced fund. Each block holds its index and ``returns``."""

    def count_weekdays_before(day: Column) -> Column:
        return weekday_number(date_sub(day, 1))

    fund_window = fund_history_window()
    nav_date = col("nav_date")
    scenario = col("scenario")
    scenario_index = greatest(
        count_weekdays_before(nav_date) - count_weekdays_before(lit(start)), lit(-1)
    )
    is_last_in_scenario = ~lead(scenario).over(fund_window).eqNullSafe(scenario)
    price_return = relative_change(col("nav"), lag("nav").over(fund_window))
    # A price outside the period contributes no return, but still marks the fund as priced.
    scenario_cols = {
        "move": when(nav_date <= end, price_return),
        "scenario": when(nav_date.between(start, end), scenario).otherwise(0),
    }
    returns = (
        F.sum(when(scenario % _BLOCK_SIZE == i, col("move")))
        for i in range(_BLOCK_SIZE)
    )
    return (
        corrected_prices(nav, as_of)
        .filter("nav > 0")
        .withColumn("scenario", scenario_index)
        .withColumn("closes", is_last_in_scenario)
        .filter("closes")
        .withColumns(scenario_cols)
        .groupBy("fund_id", floor(scenario / _BLOCK_SIZE).cast("int").alias("block"))
        .agg(array(*map(zeroifnull, returns)).alias("returns"))
        .groupBy("fund_id")
        .agg(collect_list(struct("block", "returns")).alias("blocks"))
        .select(id_to_code(col("fund_id")).alias("fund_code"), "blocks")
    )
