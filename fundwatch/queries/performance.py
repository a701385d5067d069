"""Queries for the returns and risk of all funds over their full history."""

from pyspark.sql import DataFrame, SparkSession

from fundwatch.operators import returns, risk, units
from fundwatch.queries.definitions import PRICES, STEPS
from fundwatch.queries.standard import table

PERIODS = """
observed AS (
    SELECT fund_id, nav_date, max(nav) AS nav, date_trunc('month', nav_date)::DATE AS month_start
    FROM nav WHERE series = '@VCOTA' AND fund_id IS NOT NULL AND nav_date >= DATE '2020-01-01'
    GROUP BY fund_id, nav_date
),
starts AS (
    SELECT * FROM observed
    QUALIFY nav_date = max(nav_date) OVER (PARTITION BY fund_id, month_start)
        AND isodow(nav_date) <= 5
),
ends AS (
    SELECT * FROM observed WHERE isodow(nav_date) <= 5
    QUALIFY nav_date = max(nav_date) OVER (PARTITION BY fund_id, month_start)
),
periods AS (
    SELECT s.fund_id, s.month_start, s.nav_date AS start_date, e.nav_date AS end_date,
           s.nav AS opening, e.nav AS closing
    FROM starts s
    LEFT JOIN ends e ON e.fund_id = s.fund_id AND e.month_start = s.month_start + INTERVAL 1 YEAR
)"""


def month_end_navs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's last observation of every month since 2020, if it falls on a weekday."""
    return returns.month_end_navs(table(spark, data_dir, "nav"))


MONTH_END_NAVS_SQL = f"WITH {PERIODS} SELECT fund_id, nav_date, nav FROM starts"


def twelve_month_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's return from every month-end since 2020 to the same month a year later."""
    return returns.twelve_month_returns(table(spark, data_dir, "nav"))


TWELVE_MONTH_RETURNS_SQL = f"""
WITH {PERIODS}
SELECT fund_id, start_date, end_date,
       if(opening = 0, 0.00001, opening) AS start_nav, closing AS end_nav,
       (end_nav::DECIMAL(28, 8) - start_nav) / start_nav * 100 AS return_pct
FROM periods
"""


def return_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all funds by twelve-month return for each starting month."""
    return returns.return_ranking(table(spark, data_dir, "nav"))


RETURN_RANKING_SQL = f"""
WITH {PERIODS},
rounded AS (
    SELECT month_start, fund_id,
           ((closing::DECIMAL(28, 8) - opening) * 100000000)::HUGEINT AS gain,
           (opening::DECIMAL(28, 8) * 100000000)::HUGEINT AS base,
           sign(gain) * ((2000000 * abs(gain) + base) // (2 * base)) AS steps,
           (steps::DECIMAL(30, 0) * 0.0001)::DECIMAL(28, 4) AS return_pct
    FROM periods WHERE opening > 0 AND closing IS NOT NULL
)
SELECT month_start, fund_id, return_pct,
       rank() OVER (PARTITION BY month_start ORDER BY return_pct DESC) AS return_rank,
       count(*) OVER (PARTITION BY month_start) AS peer_count
FROM rounded
"""


def fund_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total return, volatility and maximum drawdown for each fund."""
    return risk.fund_risk_profile(table(spark, data_dir, "nav"))


FUND_RISK_PROFILE_SQL = f"""
WITH {PRICES},
path AS (
    SELECT *, lag(nav) OVER history AS previous, max(nav) OVER history AS peak
    FROM prices WHERE nav > 0 WINDOW history AS (PARTITION BY fund_id ORDER BY nav_date)
)
SELECT fund_id, count(*) AS price_count, min(nav_date) AS first_date, max(nav_date) AS last_date,
       (arg_max(nav, nav_date) / arg_min(nav, nav_date) - 1) * 100 AS total_return_pct,
       stddev_samp((nav - previous) / previous * 100) AS volatility_pct,
       max((peak - nav) / peak * 100) AS max_drawdown_pct
FROM path GROUP BY fund_id
"""


def fund_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's alpha and beta against the mean daily return across funds."""
    return risk.fund_market_beta(table(spark, data_dir, "nav"))


FUND_MARKET_BETA_SQL = f"""
WITH {STEPS},
daily AS (
    SELECT fund_id, (nav - prev_nav) / prev_nav AS own,
           avg(own) OVER (PARTITION BY nav_date) AS market
    FROM steps
    WHERE prev_date = nav_date - 1 AND prev_nav > 0
      AND 5 * abs(nav::DECIMAL(28, 8) - prev_nav) <= prev_nav
)
SELECT fund_id, count(*) AS day_count,
       regr_intercept(own, market) AS alpha, regr_slope(own, market) AS beta
FROM daily GROUP BY fund_id HAVING day_count >= 30 AND min(market) < max(market)
"""


def fund_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each fund's monthly change in assets into inflows, outflows and price gain."""
    return units.fund_flows(table(spark, data_dir, "nav"))


FUND_FLOWS_SQL = f"""
WITH {PRICES},
issued AS (SELECT fund_id, nav_date, max(nav) AS n FROM nav WHERE series = '@QTCOTAS' GROUP BY ALL),
sizes AS (
    SELECT fund_id, nav_date, nav::DECIMAL(19, 8) AS price, n::DECIMAL(19, 8) AS units
    FROM prices JOIN issued USING (fund_id, nav_date) WHERE nav > 0 AND n >= 0
),
pairs AS (
    SELECT s.fund_id, s.nav_date, e.units * e.price AS opening, s.units * s.price AS closing,
           (s.units - e.units) * s.price AS flow, e.units * (s.price - e.price) AS gain
    FROM sizes s ASOF JOIN sizes e ON s.fund_id = e.fund_id AND s.nav_date > e.nav_date
),
months AS (
    SELECT fund_id, date_trunc('month', nav_date)::DATE AS month_start,
           first(opening ORDER BY nav_date) AS opening_assets, sum(greatest(flow, 0)) AS inflow,
           sum(greatest(-flow, 0)) AS outflow, sum(gain) AS price_gain,
           last(closing ORDER BY nav_date) AS closing_assets
    FROM pairs GROUP BY ALL
)
SELECT fund_id, month_start, round(COLUMNS(* EXCLUDE (fund_id, month_start)), 2)::DECIMAL(38, 2)
FROM months
"""
