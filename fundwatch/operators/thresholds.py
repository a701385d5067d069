"""Statistics for tuning the alert threshold, and volatility-based alerts that adapt per fund."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    row_number,
    stddev_samp,
    struct,
)

from fundwatch.functions.dates import month_start
from fundwatch.functions.moves import Percent, is_breach, percent_change
from fundwatch.operators.prices import (
    FUND_DAY_KEYS,
    daily_prices,
    day_pairs,
    fund_history_window,
    with_previous_price,
)

CANDIDATE_THRESHOLDS = (0, 1, 2, 3, 5, 10)
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def threshold_sweep(
    nav: DataFrame, thresholds: Sequence[Percent] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count breaches and affected funds per month for each candidate threshold.

    Thresholds are aggregated as columns and unpivoted only in the small final result, so adding
    thresholds does not increase the number of shuffled rows.
    """
    price = col("nav")
    prev_price = coalesce("prev_nav", "nav")
    pct_by_col = {f"breaches_{i}": pct for i, pct in enumerate(thresholds)}
    per_fund = (
        day_pairs(nav)
        .groupBy(month_start(col("nav_date")).alias("month_start"), "fund_id")
        .agg(
            *[
                count_if(is_breach(price, prev_price, p)).alias(n)
                for n, p in pct_by_col.items()
            ]
        )
    )
    threshold_stats = [
        struct(
            lit(pct).alias("threshold_pct"),
            F.sum(name).alias("breach_count"),
            count_if(col(name) > 0).alias("fund_count"),
        )
        for name, pct in pct_by_col.items()
    ]
    per_month = per_fund.groupBy("month_start").agg(
        array(*threshold_stats).alias("outcomes")
    )
    return per_month.select("month_start", inline("outcomes"))


def approx_change_quantiles(nav: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the monthly p50, p95 and p99 of absolute daily percent changes across all funds.

    Each task builds a bounded-size sketch, which avoids sorting a whole month in one partition.
    The relative rank error is at most about ``1 / accuracy``.
    """
    abs_change = F.abs(percent_change(col("prev_nav"), col("nav")))
    percentiles = percentile_approx(abs_change, list(QUANTILES.values()), accuracy)
    return (
        day_pairs(nav)
        .filter((col("nav") > 0) & col("prev_nav").isNotNull())
        .groupBy(month_start(col("nav_date")).alias("month_start"))
        .agg(
            count("*").alias("move_count"),
            *[percentiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def volatility_alerts(
    nav: DataFrame,
    window_size: int = 20,
    z_threshold: float = 5,
    min_volatility_pct: float = 0.001,
) -> DataFrame:
    """Find returns more than ``z_threshold`` standard deviations from the fund's rolling mean.

    The rolling window covers the preceding ``window_size`` returns. A single fixed threshold is
    too loose for cash funds and too tight for equity funds. Funds with near-zero volatility are
    excluded, since any change would look like an outlier.
    """
    rolling_window = fund_history_window().rowsBetween(-window_size, -1)
    return_pct = col("return_pct")
    volatility = col("volatility_pct")
    return (
        with_previous_price(daily_prices(nav).filter(col("nav") > 0))
        .filter(col("prev_nav").isNotNull())
        .select(
            *FUND_DAY_KEYS,
            percent_change(col("nav"), col("prev_nav")).alias("return_pct"),
        )
        .withColumns(
            {
                "position": row_number().over(fund_history_window()),
                "usual_pct": avg(return_pct).over(rolling_window),
                "volatility_pct": stddev_samp(return_pct).over(rolling_window),
            }
        )
        .filter((col("position") > window_size) & (volatility > min_volatility_pct))
        .filter(F.abs(return_pct - col("usual_pct")) > z_threshold * volatility)
        .select(*FUND_DAY_KEYS, "return_pct", "volatility_pct")
    )
