"""Queries for the valuation, exposure and risk of client fund holdings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundwatch.clock import subtract_months
from fundwatch.operators import (
    look_through,
    monitoring,
    ownership,
    scenarios,
    units,
    valuation,
)
from fundwatch.operators.prices import latest_prices
from fundwatch.queries.definitions import CORRECTED, EVENING, IN_WINDOW, PRICES, WATCHED
from fundwatch.queries.standard import AS_OF, tables
from fundwatch.rules import LOOK_BACK_MONTHS

HELD = """
held AS (
    SELECT client_id, fund_code, coalesce(sum(qtdcotas), 0) AS units,
           coalesce(sum(valorcorrigido), 0) AS booked_value
    FROM holdings WHERE client_id IS NOT NULL AND fund_code IS NOT NULL GROUP BY ALL
)"""


def holdings_revaluation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Revalue all fund holdings at the latest price and flag mismatches with the booked value."""
    holdings, nav = tables(spark, data_dir, "holdings", "nav")
    return valuation.holdings_revaluation(holdings, latest_prices(nav, as_of))


HOLDINGS_REVALUATION_SQL = f"""
WITH {EVENING}, {HELD}
SELECT held.*, nav_date, nav, units::DOUBLE * nav AS market_value,
       CASE WHEN nav IS NULL THEN 'unpriced'
            WHEN coalesce(try(abs(units * nav - booked_value) > 1),
                          abs(market_value - booked_value) > 1) THEN 'differs'
            ELSE 'agrees' END AS status
FROM held LEFT JOIN latest USING (fund_code)
"""


def alert_client_impact(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the value change of each client holding in a fund with an alert on the report date."""
    nav, holdings, watchlist = tables(spark, data_dir, "nav", "holdings", "watchlist")
    alerts = monitoring.nav_alerts(monitoring.nav_changes(nav, as_of, months=0), as_of)
    return valuation.alert_client_impact(alerts, holdings, watchlist)


ALERT_CLIENT_IMPACT_SQL = f"""
WITH {EVENING}, {HELD}
SELECT client_id, fund_code, units,
       units::DOUBLE * (nav::DECIMAL(28, 8) - prev_nav) AS value_change, {WATCHED} AS watched
FROM held JOIN alerts USING (fund_code)
"""


def client_value_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the daily value of each watchlist client's current holdings over the last month."""
    holdings, nav, watchlist = tables(spark, data_dir, "holdings", "nav", "watchlist")
    start = subtract_months(as_of, LOOK_BACK_MONTHS)
    return valuation.client_value_history(holdings, nav, watchlist, start, as_of)


CLIENT_VALUE_HISTORY_SQL = f"""
WITH {PRICES},
daily AS (
    SELECT client_id, fund_code, qtdcotas, DATE '2022-02-11' + unnest(range(29))::INT AS value_date
    FROM holdings WHERE fund_code IS NOT NULL AND qtdcotas IS NOT NULL AND {WATCHED}
)
SELECT client_id, value_date, coalesce(sum(qtdcotas::DOUBLE * nav), 0) AS market_value,
       count(DISTINCT fund_code) FILTER (nav IS NOT NULL) AS priced_funds,
       count(DISTINCT fund_code) FILTER (nav IS NULL) AS unpriced_funds
FROM daily ASOF LEFT JOIN prices ON fund_code = fund_id::VARCHAR AND value_date >= nav_date
WHERE isodow(value_date) <= 5 GROUP BY ALL
"""


def stale_price_reach(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return every client exposed to a stale fund, directly or through funds of funds."""
    nav, holdings = tables(spark, data_dir, "nav", "holdings")
    return ownership.stale_price_reach(
        monitoring.stale_funds(latest_prices(nav, as_of)), holdings
    )


STALE_PRICE_REACH_SQL = f"""
WITH RECURSIVE {EVENING},
edges AS (
    SELECT DISTINCT client_id, fund_code FROM holdings WHERE qtdcotas > 0 AND client_id IS NOT NULL
),
chains(client_id, stale_fund_id, holders) AS (
    SELECT client_id, stale.fund_code::BIGINT, [client_id] FROM edges JOIN stale USING (fund_code)
    UNION ALL
    SELECT e.client_id, stale_fund_id, list_append(holders, e.client_id)
    FROM chains c JOIN edges e ON e.fund_code = c.client_id::VARCHAR
    WHERE NOT list_contains(holders, e.client_id)
)
SELECT client_id, len(holders)::INT AS depth, stale_fund_id FROM chains
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY depth, stale_fund_id) = 1
"""


def holdings_look_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each watchlist client's holdings through funds of funds to underlying exposures."""
    return look_through.holdings_look_through(
        *tables(spark, data_dir, "holdings", "watchlist")
    )


def client_value_at_risk(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each client's value at risk and expected shortfall from a year of fund returns."""
    return scenarios.value_at_risk(*tables(spark, data_dir, "holdings", "nav"), as_of)


CLIENT_VALUE_AT_RISK_SQL = f"""
WITH {CORRECTED},
kept AS (
    SELECT fund_id::VARCHAR AS fund_code, nav_date, nav FROM corrected
    WHERE nav > 0 AND nav_date <= DATE '2022-03-11'
),
days AS (
    SELECT DATE '2021-03-12' + n::INT AS day, day - if(isodow(day) = 1, 3, 1) AS day_before
    FROM range(365) AS numbers(n) WHERE isodow(day) <= 5
),
funds AS (SELECT DISTINCT fund_code FROM kept),
moves AS (
    SELECT g.fund_code, day, (later.nav - earlier.nav)::DOUBLE / earlier.nav AS move
    FROM (FROM funds, days) g
    ASOF JOIN kept later ON later.fund_code = g.fund_code AND later.nav_date <= day
    ASOF JOIN kept earlier ON earlier.fund_code = g.fund_code AND earlier.nav_date <= day_before
),
used AS (
    SELECT client_id, fund_code, sum(valorcorrigido) AS value,
           coalesce(fund_code IN (FROM funds), false) AS modelled
    FROM holdings WHERE client_id IS NOT NULL AND valorcorrigido IS NOT NULL
    GROUP BY client_id, fund_code
),
losses AS (
    SELECT client_id, sum(if(modelled, value, 0)) AS modelled_value,
           sum(if(modelled, 0, value)) AS unmodelled_value,
           coalesce(sum(-value::DOUBLE * move), 0) AS loss
    FROM used CROSS JOIN days LEFT JOIN moves USING (fund_code, day) GROUP BY client_id, day
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY loss DESC) <= 14
)
SELECT * EXCLUDE (loss), min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
FROM losses GROUP BY ALL
"""


def fund_unit_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile the units held by clients against the units issued by each fund."""
    return units.unit_reconciliation(*tables(spark, data_dir, "nav", "holdings"), as_of)


FUND_UNIT_RECONCILIATION_SQL = f"""
WITH {HELD},
issued AS (
    SELECT fund_id::VARCHAR AS fund_code, nav_date AS issued_date, nav AS issued_units FROM nav
    WHERE series = '@QTCOTAS' AND fund_id IS NOT NULL AND nav IS NOT NULL AND {IN_WINDOW}
    QUALIFY row_number() OVER (PARTITION BY fund_id ORDER BY nav_date DESC, nav DESC) = 1
),
funds AS (
    SELECT fund_code, sum(qtdcotas) AS all_units FROM holdings
    WHERE fund_code IS NOT NULL GROUP BY ALL
),
largest AS (
    SELECT *, count(*) OVER (PARTITION BY fund_code) AS holders FROM held WHERE units > 0
    QUALIFY row_number() OVER (PARTITION BY fund_code ORDER BY units DESC, client_id) = 1
)
SELECT fund_code, issued_date, issued_units, coalesce(all_units, 0) AS held_units,
       coalesce(holders, 0) AS holder_count, client_id AS top_client_id, units AS top_units,
       CASE WHEN issued_units IS NULL THEN 'unknown'
            WHEN held_units > issued_units THEN 'over_held' ELSE 'covered' END AS status
FROM funds LEFT JOIN largest USING (fund_code) FULL JOIN issued USING (fund_code)
"""
