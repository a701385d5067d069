"""Data quality checks on the source tables, the full NAV history, and the alert rule."""

from pyspark.sql import DataFrame, SparkSession

from fundwatch.operators import quality, run_dates, thresholds, validation
from fundwatch.queries.definitions import (
    BREACH,
    CHANGES,
    PRICE_ROWS,
    PRICES,
    RUNS,
    STEPS,
)
from fundwatch.queries.standard import FIRST_RUN_DATE, LAST_RUN_DATE, table
from fundwatch.sources.catalog import Sources
from fundwatch.sources.schemas import SCHEMAS, SYSTEM_TABLES


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas of the eleven system tables and count nulls, blanks and duplicates."""
    return validation.source_validation(
        Sources.at(spark, data_dir).read_all(SYSTEM_TABLES)
    )


SOURCE_VALIDATION_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(t.{column}) AS null_count,
           count(*) FILTER (regexp_full_match(t.{column}::VARCHAR, ' *')) AS blank_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS surplus_rows
    FROM {name} t
    """ for name in SYSTEM_TABLES for column in SCHEMAS[name].names)


def missed_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price changes of 3% or more across weekends, holidays and data gaps."""
    return quality.missed_moves(table(spark, data_dir, "nav"))


MISSED_MOVES_SQL = f"""
WITH {STEPS}
SELECT fund_id, nav_date, prev_date, (nav_date - prev_date)::INT AS gap_days, nav, prev_nav
FROM steps WHERE gap_days >= 2 AND nav > 0 AND {BREACH}
"""


def nav_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of weekdays on which a fund published no price."""
    return quality.nav_gaps(table(spark, data_dir, "nav"))


NAV_GAPS_SQL = f"""
WITH {STEPS},
skipped AS (SELECT *, unnest(range(prev_date + 1, nav_date, INTERVAL 1 DAY)) AS missed FROM steps)
SELECT fund_id, prev_date AS last_before, nav_date AS first_after, count(*)::INT AS missing_weekdays
FROM skipped WHERE isodow(missed) <= 5 GROUP BY ALL
"""


def frozen_navs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive identical prices."""
    return quality.frozen_navs(table(spark, data_dir, "nav"))


FROZEN_NAVS_SQL = f"""
WITH {PRICES},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY fund_id ORDER BY nav_date)
            - row_number() OVER (PARTITION BY fund_id, nav ORDER BY nav_date) AS island
    FROM prices
)
SELECT fund_id, min(nav_date) AS start_date, max(nav_date) AS end_date, count(*) AS price_count, nav
FROM islands GROUP BY fund_id, nav, island HAVING price_count >= 5
"""


def nav_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes of 3% or more that revert at the next price."""
    return quality.nav_spikes(table(spark, data_dir, "nav"))


NAV_SPIKES_SQL = f"""
WITH {STEPS},
triples AS (
    SELECT a.fund_id, a.nav_date, a.prev_nav AS before_nav, a.nav, b.nav AS after_nav,
           a.nav::DECIMAL(28, 8) AS wide
    FROM steps a JOIN steps b ON b.fund_id = a.fund_id AND b.prev_date = a.nav_date
)
SELECT * EXCLUDE (wide) FROM triples
WHERE before_nav > 0 AND after_nav > 0
  AND least(abs(wide - before_nav), abs(wide - after_nav)) >= 0.03 * wide
  AND abs(after_nav::DECIMAL(28, 8) - before_nav) * 100 < before_nav
"""


def nav_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices loaded with conflicting values, and flag where the maximum hides a correction."""
    return quality.nav_restatements(table(spark, data_dir, "nav"))


NAV_RESTATEMENTS_SQL = f"""
WITH {PRICE_ROWS}
SELECT fund_id, nav_date, count(DISTINCT nav) AS value_count,
       first(nav ORDER BY loaded_at, nav DESC) AS first_nav,
       first(nav ORDER BY loaded_at DESC, nav DESC) AS last_nav,
       max(nav) AS max_nav, last_nav < max_nav AS correction_hidden
FROM price_rows GROUP BY fund_id, nav_date HAVING value_count > 1
"""


def nav_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that do not reconcile with the fund's net assets and units issued."""
    return quality.nav_consistency(table(spark, data_dir, "nav"))


NAV_CONSISTENCY_SQL = f"""
WITH {PRICES},
assets AS (
    SELECT fund_id, nav_date, max(nav) AS net_assets FROM nav WHERE series = '@PATLIQ' GROUP BY ALL
),
issued AS (
    SELECT fund_id, nav_date, max(nav) AS units FROM nav WHERE series = '@QTCOTAS' GROUP BY ALL
)
SELECT *, net_assets / units AS implied_nav, (nav / implied_nav - 1) * 100 AS difference_pct
FROM prices JOIN assets USING (fund_id, nav_date) JOIN issued USING (fund_id, nav_date)
WHERE net_assets > 0 AND units > 0 AND abs(difference_pct) > 0.01
"""


def alerts_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each evening run's point-in-time alerts with those after late-arriving prices."""
    return run_dates.alerts_as_known(
        table(spark, data_dir, "nav"), FIRST_RUN_DATE, LAST_RUN_DATE
    )


ALERTS_AS_KNOWN_SQL = f"""
WITH {PRICE_ROWS}, {RUNS},
cutoffs AS (
    SELECT *, true AS is_known, run_date + TIME '17:00:00' AS cutoff FROM runs
    UNION ALL SELECT *, false, TIMESTAMP 'infinity' FROM runs
),
seen AS (
    SELECT run_date, as_of, is_known, fund_id, max(nav) FILTER (nav_date = as_of) AS price,
           max(nav) FILTER (nav_date < as_of) AS earlier
    FROM cutoffs JOIN price_rows ON nav_date BETWEEN as_of - 1 AND as_of AND loaded_at <= cutoff
    GROUP BY ALL
),
rated AS (
    SELECT *, price AS nav, coalesce(earlier, price) AS prev_nav, {BREACH} AS alerts FROM seen
)
SELECT run_date, as_of, fund_id,
       max(nav) FILTER (is_known) AS known_nav, max(nav) FILTER (NOT is_known) AS final_nav,
       CASE WHEN count_if(alerts) = 2 THEN 'confirmed'
            WHEN bool_or(alerts AND is_known) THEN 'withdrawn' ELSE 'missed' END AS outcome
FROM rated GROUP BY ALL HAVING bool_or(alerts)
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the breaches each candidate threshold would have raised per month."""
    return thresholds.threshold_sweep(table(spark, data_dir, "nav"))


THRESHOLD_SWEEP_SQL = f"""
WITH {CHANGES},
tried AS (SELECT *, nav::DECIMAL(28, 8) AS wide, unnest([0, 1, 2, 3, 5, 10]) AS pct FROM paired),
rated AS (SELECT *, abs(wide - prev_nav) * 100 >= pct * wide AS breaches FROM tried)
SELECT date_trunc('month', nav_date)::DATE AS month_start, pct AS threshold_pct,
       count(*) FILTER (breaches) AS breach_count,
       count(DISTINCT fund_code) FILTER (breaches) AS fund_count
FROM rated GROUP BY ALL
"""


def volatility_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price changes that are outliers relative to the fund's recent volatility."""
    return thresholds.volatility_alerts(table(spark, data_dir, "nav"))


VOLATILITY_ALERTS_SQL = f"""
WITH {PRICES},
moves AS (
    SELECT fund_id, nav_date, lag(nav) OVER history AS previous,
           (nav - previous) / previous * 100 AS return_pct
    FROM prices WHERE nav > 0 WINDOW history AS (PARTITION BY fund_id ORDER BY nav_date)
),
trailing_moves AS (
    SELECT *, list(return_pct) OVER (
        PARTITION BY fund_id ORDER BY nav_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    ) AS recent
    FROM moves WHERE return_pct IS NOT NULL
)
SELECT fund_id, nav_date, return_pct, list_stddev_samp(recent) AS volatility_pct
FROM trailing_moves
WHERE len(recent) = 20 AND volatility_pct > 0.001
  AND abs(return_pct - list_avg(recent)) > 5 * volatility_pct
"""


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily price changes per month, across all funds."""
    return thresholds.approx_change_quantiles(table(spark, data_dir, "nav"))
