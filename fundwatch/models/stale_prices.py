"""Estimate the price of each stale fund on the report date.

A fund's log return over a gap of several weekdays is modelled as its drift per weekday, plus
``beta`` times the market return (the mean of the funds that did report), plus noise that scales
with the square root of the gap. All three are fitted to the fund's full history with exponential
decay weights. Training uses gaps of any length, so weekly and monthly funds need no special case.

Every fit is shrunk towards the market average, more strongly when the fund's own returns are less
informative. A fund with no returns follows the market.
"""

from datetime import date
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    exp,
    expm1,
    greatest,
    lit,
    log,
    max_by,
    min_by,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from fundwatch.functions.codes import id_to_code
from fundwatch.functions.dates import weekday_number
from fundwatch.operators.monitoring import stale_prices
from fundwatch.operators.prices import daily_prices, latest_prices, with_previous_price
from fundwatch.operators.risk import PLAUSIBLE_MOVE_PCT
from fundwatch.sources.folders import Scratch, materialize

HALF_LIFE_DAYS = 130

# Priors for every fund: the standard deviations of drift (mean 0) and beta (mean 1), and the
# weight of the prior noise variance, expressed as a number of pseudo-observations.
DRIFT_PRIOR_STDDEV = 0.001
BETA_PRIOR_STDDEV = 1.0
NOISE_PRIOR_RETURNS = 3

_MIN_NOISE_VARIANCE = 1e-16


def stale_price_estimate(
    nav: DataFrame,
    as_of: date,
    half_life_days: float = HALF_LIFE_DAYS,
    confidence: float = 0.95,
) -> DataFrame:
    """Return one row per stale fund with its last price and a price ``estimate`` for ``as_of``.

    ``low`` and ``high`` bound the prediction interval at the ``confidence`` level. ``return_count``
    is the number of the fund's own returns used in the fit; their weight halves every
    ``half_life_days`` weekdays. Prices after ``as_of`` are ignored, and the estimate is null for a
    fund with no positive price.
    """

    def weekdays_since(date_col: str) -> Column:
        return weekday_number(lit(as_of)) - weekday_number(col(date_col))

    returns = with_previous_price(
        daily_prices(nav, end=as_of).filter(col("nav") > 0)
    ).select(
        id_to_code(col("fund_id")).alias("fund_code"),
        "nav_date",
        "nav",
        weekdays_since("nav_date").alias("age"),
        weekdays_since("prev_date").alias("prev_age"),
        (weekdays_since("prev_date") - weekdays_since("nav_date")).alias("gap"),
        (log("nav") - log("prev_nav")).alias("change"),
    )
    with Scratch(nav.sparkSession) as scratch:
        returns = scratch.save(returns)
        market, prior_var = _compute_market_returns(returns)
        fits = _fit_fund_models(
            _aggregate_regression_sums(returns, market, half_life_days), prior_var
        )
        fits = materialize(fits, "stale-price-fits")

    gap = col("age")
    market_return = col("market_since")
    expected_return = col("drift") * gap + col("beta") * market_return
    # Prediction variance combines the noise over the gap with the uncertainty in drift and beta.
    param_variance = gap * (
        col("drift_doubt") * gap + 2 * col("joint_doubt") * market_return
    )
    param_variance += col("beta_doubt") * market_return**2
    variance = col("noise") * (greatest(gap, lit(1)) + param_variance)
    margin = _t_quantile((1 + confidence) / 2, col("freedom")) * sqrt(variance)
    base_price = col("base").cast("double")
    return (
        stale_prices(latest_prices(nav, as_of))
        .join(fits, "fund_code", "left")
        .select(
            "fund_code",
            col("nav_date").alias("last_date"),
            col("nav").alias("last_nav"),
            lit(as_of).alias("as_of"),
            (base_price * exp(expected_return)).alias("estimate"),
            (base_price * exp(expected_return - margin)).alias("low"),
            (base_price * exp(expected_return + margin)).alias("high"),
            "beta",
            (expm1(market_return) * 100).alias("market_move_pct"),
            zeroifnull("return_count").alias("return_count"),
        )
    )


def _is_training_example() -> Column:
    return (col("gap") > 0) & (F.abs("change") * 100 <= PLAUSIBLE_MOVE_PCT)


def _compute_market_returns(returns: DataFrame) -> tuple[DataFrame, float]:
    """Return the market log return since each ``age`` and the mean cross-sectional variance.

    Only one row per weekday is collected to the driver and then broadcast.
    """
    daily_return = when(_is_training_example() & (col("gap") == 1), col("change"))
    daily = returns.groupBy("age").agg(
        zeroifnull(avg(daily_return)), var_pop(daily_return)
    )
    ages, mean_returns, variances = daily.toArrow().sort_by("age").columns
    cumulative = np.cumsum(mean_returns.to_numpy()) - mean_returns.to_numpy()
    market = returns.sparkSession.createDataFrame(
        pa.table({"age": ages, "market_since": cumulative})
    )
    return broadcast(market), max(
        pc.mean(variances).as_py() or 0.0, _MIN_NOISE_VARIANCE
    )


def _aggregate_regression_sums(
    returns: DataFrame, market: DataFrame, half_life_days: float
) -> DataFrame:
    """Sum the weighted cross-products of gap, market return and excess return for each fund."""
    gap = col("gap").cast("double")
    market_return = col("market_before") - col("market_since")
    excess_return = col("change") - market_return
    decay_weight = when(_is_training_example(), F.pow(0.5, col("age") / half_life_days))

    def sum_products(left: Column, right: Column) -> Column:
        return zeroifnull(F.sum(try_divide(decay_weight * left * right, gap)))

    return (
        returns.join(market, "age")
        .join(market.toDF("prev_age", "market_before"), "prev_age", "left")
        .groupBy("fund_code")
        .agg(
            F.min("age").alias("age"),
            min_by("market_since", "age").alias("market_since"),
            max_by("nav", "nav_date").alias("base"),
            count(decay_weight).alias("return_count"),
            greatest(F.sum(decay_weight) - 2, lit(0.0)).alias("own_freedom"),
            sum_products(gap, gap).alias("gap_gap"),
            sum_products(gap, market_return).alias("gap_move"),
            sum_products(market_return, market_return).alias("move_move"),
            sum_products(gap, excess_return).alias("gap_excess"),
            sum_products(market_return, excess_return).alias("move_excess"),
            sum_products(excess_return, excess_return).alias("excess_excess"),
        )
    )


def _fit_fund_models(sums: DataFrame, prior_var: float) -> DataFrame:
    """Estimate noise from a weakly regularised fit, then refit with a penalty scaled by it."""
    explained = col("drift") * col("gap_excess") + (col("beta") - 1) * col(
        "move_excess"
    )
    residual_dof = col("own_freedom")
    residual_var = try_divide(col("excess_excess") - explained, residual_dof)
    total_dof = residual_dof + NOISE_PRIOR_RETURNS
    # Noise variance differs between funds by orders of magnitude, so shrink it on a log scale.
    variance_ratio = greatest(residual_var, lit(_MIN_NOISE_VARIANCE)) / prior_var
    noise_var = prior_var * F.pow(variance_ratio, residual_dof / total_dof)
    initial_fit = _solve_ridge(
        sums.withColumn("noise", lit(max(prior_var / 100, _MIN_NOISE_VARIANCE)))
    )
    return _solve_ridge(
        initial_fit.withColumns({"noise": noise_var, "freedom": total_dof})
    )


def _solve_ridge(sums: DataFrame) -> DataFrame:
    """Solve for ``drift`` and ``beta``, with variances and covariance in units of ``noise``."""
    drift_precision = col("gap_gap") + col("noise") / DRIFT_PRIOR_STDDEV**2
    beta_precision = col("move_move") + col("noise") / BETA_PRIOR_STDDEV**2
    det = drift_precision * beta_precision - col("gap_move") ** 2
    drift_var, covariance, beta_var = (
        try_divide(entry, det)
        for entry in (beta_precision, -col("gap_move"), drift_precision)
    )
    return sums.withColumns(
        {
            "drift": drift_var * col("gap_excess") + covariance * col("move_excess"),
            "beta": 1 + covariance * col("gap_excess") + beta_var * col("move_excess"),
            "drift_doubt": drift_var,
            "joint_doubt": covariance,
            "beta_doubt": beta_var,
        }
    )


def _t_quantile(probability: float, dof: Column) -> Column:
    """Approximate Student's t quantile with a truncated Cornish-Fisher expansion."""
    z = NormalDist().inv_cdf(probability)
    return z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)
