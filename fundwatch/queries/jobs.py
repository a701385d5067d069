"""Queries that run a batch job in a new scratch directory and read back its output."""

from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fundwatch.clock import format_run_timestamp
from fundwatch.functions.dates import local_timestamp_literal
from fundwatch.operators.positions import POSITION_TABLES
from fundwatch.plans import (
    backfill,
    clean_prices,
    futures_history,
    history,
    nav_store,
    reports,
    schedule,
    snapshot,
)
from fundwatch.queries import positions
from fundwatch.queries.definitions import (
    BREACH,
    CHANGES,
    CORRECTED,
    DIRECTORY,
    EVENING,
    PRICE_LIST,
    PRICE_ROWS,
    PRICES,
    RUNS,
    WATCHED,
)
from fundwatch.queries.standard import (
    AS_OF,
    CODE_MAPPING,
    FIRST_RUN_DATE,
    LAST_RUN_DATE,
    RUN_TIME,
    table,
)
from fundwatch.relational import union_all
from fundwatch.rules import EVENING_RUN
from fundwatch.session import map_concurrently
from fundwatch.sources.catalog import Sources
from fundwatch.sources.files import FORMATS, write_table
from fundwatch.sources.folders import new_scratch_path

# Run times and thresholds: Friday evening, an ad hoc Sunday run, and Monday evening with a rerun.
HISTORY_RUNS = (
    (datetime(2022, 3, 11, 17, 0), 3),
    (datetime(2022, 3, 13, 9, 30), 3),
    (RUN_TIME, 1),
    (RUN_TIME, 3),
)

# The earlier snapshot's report date, and the loaded_at boundaries that split nav into batches.
# The earlier snapshot is built from the first batch only.
EARLIER_AS_OF = date(2022, 2, 28)
LOAD_CUTS = (datetime(2022, 3, 1), datetime(2022, 3, 12))

# The first trading days of the second and third batches of futures snapshots.
SNAPSHOT_CUTS = (date(2022, 3, 1), date(2022, 3, 11))


def variation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the evening report and return the union of its four fund tables."""
    sources = Sources.at(spark, data_dir)
    report = reports.run_variation_report(
        sources, RUN_TIME, new_scratch_path(spark, "variation")
    )
    names = ("nav_alerts", "stale_funds", "enriched_alerts", "enriched_stale")
    unioned = union_all(
        report.tables[name].withColumn("table_name", lit(name)) for name in names
    )
    stamp = lit(format_run_timestamp(RUN_TIME)).alias("run_stamp")
    return unioned.select(
        stamp, "table_name", "fund_code", "nav_date", "nav", "prev_nav", "tax_id"
    )


VARIATION_REPORT_SQL = f"""
WITH {EVENING}, {DIRECTORY},
listed AS (
    SELECT 'nav_alerts' AS plain, 'enriched_alerts' AS enriched, fund_code, nav_date,
           'R$ ' || nav AS nav, 'R$ ' || prev_nav AS prev_nav
    FROM alerts
    UNION ALL SELECT 'stale_funds', 'enriched_stale', fund_code, nav_date, NULL, NULL FROM stale
)
SELECT '14-03-2022_17-00' AS run_stamp, * FROM (
    SELECT enriched AS table_name, fund_code, nav_date, nav, prev_nav, tax_id
    FROM listed JOIN directory USING (fund_code)
    UNION ALL SELECT plain, fund_code, nav_date, nav, prev_nav, NULL FROM listed
)
"""


def consolidated_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the consolidation report with its three extracts and return the consolidated table."""
    sources = Sources.at(spark, data_dir)
    output = new_scratch_path(spark, "consolidation")
    report_tables = reports.run_consolidation_report(
        sources, sources.read("watchlist"), output
    )
    return report_tables["consolidated"]


CONSOLIDATED_POSITIONS_SQL = f"""
SELECT * FROM ({positions.BORROWED_POSITIONS_SQL})
FULL JOIN ({positions.LENT_POSITIONS_SQL}) USING (client_id)
FULL JOIN ({positions.EQUITY_POSITIONS_SQL}) USING (client_id)
"""


def positions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the morning report and return row counts and control totals for its ten tables."""
    sources = Sources.at(spark, data_dir)
    clients = sources.read("watchlist")
    output = new_scratch_path(spark, "positions")
    report = reports.run_positions_report(
        sources, RUN_TIME.date(), clients, CODE_MAPPING, output
    )
    return reports.control_totals(report.tables)


POSITIONS_REPORT_SQL = f"""
WITH {PRICE_LIST},
totals(table_name, row_count, amount) AS (
    SELECT 'current_navs', count(current_nav), sum(current_nav) FROM price_list
    UNION ALL SELECT 'consolidated', count(*), sum(qtde_tot_aot) FROM ({CONSOLIDATED_POSITIONS_SQL})
    UNION ALL SELECT 'equity', count(*), sum(qtde_tot) FROM equity WHERE {WATCHED}
    UNION ALL SELECT 'entitlements', count(*), sum(val_prov) FROM entitlements WHERE {WATCHED}
    UNION ALL SELECT 'futures', count(*), sum(vl_ajupos) FROM futures WHERE {WATCHED}
    UNION ALL SELECT 'holdings', count(*), sum(valorcorrigido) FROM holdings WHERE {WATCHED}
    UNION ALL SELECT 'collateral', count(*), sum(garantia_requerida) FROM collateral WHERE {WATCHED}
    UNION ALL SELECT 'collateral_items', count(*), sum(valor) FROM collateral_items WHERE {WATCHED}
    UNION ALL SELECT 'lent', count(*), sum(val_liq) FROM lent WHERE {WATCHED}
    UNION ALL SELECT 'borrowed', count(*), sum(val_liq) FROM borrowed WHERE {WATCHED}
)
SELECT table_name, row_count, coalesce(amount, 0) AS control_total FROM totals
"""


def scheduled_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both reports for Friday, resume the schedule through Monday and return the run log."""
    sources = Sources.at(spark, data_dir)
    output = new_scratch_path(spark, "schedule")
    options = schedule.ReportOptions(CODE_MAPPING)
    for end_time in (datetime.combine(AS_OF, EVENING_RUN), RUN_TIME):
        schedule.run_due_reports(sources, AS_OF, end_time, output, options)
    return schedule.read_finished_runs(spark, output)


SCHEDULED_REPORTS_SQL = f"""
WITH {PRICE_ROWS}, {RUNS},
period AS (SELECT * FROM runs WHERE run_date BETWEEN DATE '2022-03-11' AND DATE '2022-03-14'),
starts AS (
    SELECT *, 'positions' AS report, run_date + TIME '06:55:00' AS started FROM period
    UNION ALL SELECT *, 'variation', run_date + TIME '17:00:00' FROM period
),
seen AS (
    SELECT started, max(nav_date) AS last_date, max(nav) FILTER (nav_date = as_of) AS price,
           max(nav) FILTER (nav_date = as_of - 1) AS earlier
    FROM starts JOIN price_rows ON nav_date BETWEEN window_start AND as_of AND loaded_at <= started
    GROUP BY started, fund_id
),
rated AS (
    SELECT started, price AS nav, coalesce(earlier, price) AS prev_nav, {BREACH} AS alerts,
           dense_rank() OVER (PARTITION BY started ORDER BY last_date DESC) AS recency
    FROM seen
)
SELECT run_date, report, strftime(started, '%d-%m-%Y_%H-%M') AS run_stamp, as_of,
       count(recency) AS priced_funds,
       if(report = 'variation', count(*) FILTER (recency > 2), NULL) AS stale_count,
       if(report = 'variation', count(*) FILTER (alerts), NULL) AS alert_count,
       if(report = 'positions',
          {" + ".join(f"(SELECT count(*) FROM {t} WHERE {WATCHED})" for t in POSITION_TABLES)},
          NULL) AS position_rows
FROM starts LEFT JOIN rated USING (started) GROUP BY run_date, report, started, as_of
"""


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record four runs, the last overwriting the third, and return the full history."""
    nav = table(spark, data_dir, "nav")
    output = new_scratch_path(spark, "history")
    for run_time, threshold_pct in HISTORY_RUNS:
        history.record_run(nav, run_time, output, threshold_pct)
    return history.read_history(spark, output)


REPORT_HISTORY_SQL = f"""
WITH {CHANGES},
stamps(run_stamp, as_of) AS (
    VALUES ('11-03-2022_17-00', DATE '2022-03-10'), ('13-03-2022_09-30', DATE '2022-03-12'),
           ('14-03-2022_17-00', DATE '2022-03-11')
),
newest AS (
    SELECT * FROM stamps JOIN paired ON nav_date BETWEEN as_of - INTERVAL 1 MONTH AND as_of
    QUALIFY row_number() OVER (PARTITION BY run_stamp, fund_code ORDER BY nav_date DESC) = 1
)
SELECT run_stamp, 'alert' AS section, fund_code, as_of, nav_date, nav
FROM stamps JOIN paired ON nav_date = as_of WHERE {BREACH}
UNION ALL
SELECT run_stamp, 'stale', fund_code, as_of, nav_date, nav
FROM newest QUALIFY dense_rank() OVER (PARTITION BY run_stamp ORDER BY nav_date DESC) > 2
"""


def alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the evening alerts for every past run date."""
    nav = table(spark, data_dir, "nav")
    output = new_scratch_path(spark, "alert-backfill")
    return backfill.backfill_alerts(nav, FIRST_RUN_DATE, LAST_RUN_DATE, output)


ALERT_BACKFILL_SQL = f"""
WITH {CHANGES}, {RUNS}
SELECT run_date, changes.* FROM runs JOIN changes ON nav_date = as_of WHERE {BREACH}
"""


def stale_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the stale funds for every past run date."""
    nav = table(spark, data_dir, "nav")
    output = new_scratch_path(spark, "stale-backfill")
    return backfill.backfill_stale_funds(nav, FIRST_RUN_DATE, LAST_RUN_DATE, output)


STALE_BACKFILL_SQL = f"""
WITH {PRICES}, {RUNS}
SELECT run_date, as_of, fund_id::VARCHAR AS fund_code, max(prices.nav_date) AS nav_date
FROM runs JOIN prices ON prices.nav_date BETWEEN window_start AND as_of
GROUP BY run_date, as_of, fund_id
QUALIFY dense_rank() OVER (PARTITION BY run_date ORDER BY max(prices.nav_date) DESC) > 2
"""


def snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write February's snapshot, refresh it as of the report date and return the diff."""
    nav = table(spark, data_dir, "nav")
    output = new_scratch_path(spark, "snapshot")
    snapshot.refresh_snapshot(_split_nav_loads(nav)[0], EARLIER_AS_OF, output)
    return snapshot.refresh_snapshot(nav, AS_OF, output)


SNAPSHOT_REFRESH_SQL = f"""
WITH {EVENING},
earlier AS (
    SELECT fund_id::VARCHAR AS fund_code, nav_date AS old_date, nav AS old_nav FROM price_rows
    WHERE nav_date BETWEEN DATE '2022-01-28' AND DATE '2022-02-28' AND loaded_at < DATE '2022-03-01'
    QUALIFY row_number() OVER (PARTITION BY fund_id ORDER BY nav_date DESC, nav DESC) = 1
)
SELECT fund_code, old_date, old_nav, nav_date, nav,
       CASE WHEN old_nav IS NULL THEN 'inserted' WHEN nav IS NULL THEN 'removed'
            WHEN (old_date, old_nav) = (nav_date, nav) THEN 'unchanged' ELSE 'updated' END AS action
FROM earlier FULL JOIN latest USING (fund_code)
"""


def nav_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert nav into an empty table in three batches, replay the second and return the table."""
    first, second, third = _split_nav_loads(table(spark, data_dir, "nav"))
    output = new_scratch_path(spark, "nav-store")
    for batch in (first, second, third, second):
        nav_store.merge_load(batch, output)
    return nav_store.nav_store(spark, output).read()


NAV_UPSERT_SQL = """
SELECT fund_id, series, nav_date, max(nav) AS nav,
       min(loaded_at)::DATE AS first_load_date, max(loaded_at)::DATE AS last_load_date
FROM nav WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
"""


def table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the collateral items as Parquet and CSV, read both back and return their union."""
    items = table(spark, data_dir, "collateral_items")
    output = new_scratch_path(spark, "export")

    def export(file_format: str) -> DataFrame:
        exported = write_table(items, f"{output}/{file_format}", file_format)
        return exported.select(lit(file_format).alias("file_format"), "*")

    return union_all(map_concurrently(spark, export, FORMATS))


TABLE_EXPORT_SQL = (
    "SELECT unnest(['csv', 'parquet']) AS file_format, * FROM collateral_items"
)


def clean_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned weekday prices and quarantined rows, and return the prices."""
    nav = table(spark, data_dir, "nav")
    output = new_scratch_path(spark, "clean-prices")
    return clean_prices.publish_clean_prices(nav, output).prices


CLEAN_PRICE_HISTORY_SQL = f"""
WITH {CORRECTED},
positive AS (SELECT fund_id, nav_date, nav::DECIMAL(28, 8) AS nav FROM corrected WHERE nav > 0),
spikes AS (
    SELECT p.fund_id, p.nav_date FROM positive p
    ASOF JOIN positive b ON p.fund_id = b.fund_id AND p.nav_date > b.nav_date
    ASOF JOIN positive a ON p.fund_id = a.fund_id AND p.nav_date < a.nav_date
    WHERE least(abs(p.nav - b.nav), abs(p.nav - a.nav)) * 100 >= 3 * p.nav
      AND abs(a.nav - b.nav) * 100 < b.nav
),
accepted AS (SELECT * FROM corrected ANTI JOIN spikes USING (fund_id, nav_date) WHERE nav > 0),
offers AS (SELECT *, nav_date + unnest(range(35))::INT AS value_date FROM accepted),
filled AS (
    SELECT fund_id, value_date, arg_max(nav, nav_date) AS nav, max(nav_date) AS source_date
    FROM offers
    WHERE isodow(value_date) <= 5 AND nav_date >= value_date - INTERVAL 1 MONTH
      AND value_date <= (SELECT max(nav_date) FROM corrected)
    GROUP BY ALL
)
SELECT f.*, CASE WHEN source_date = value_date THEN 'published'
                 WHEN c.nav IS NOT NULL THEN 'replaced' ELSE 'carried' END AS status
FROM filled f LEFT JOIN corrected c ON c.fund_id = f.fund_id AND c.nav_date = f.value_date
"""


def futures_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load futures snapshots into an empty history table in three batches and return the table."""
    futures = table(spark, data_dir, "futures")
    output = new_scratch_path(spark, "futures-history")
    for batch in _split_into_batches(
        futures, "dt_datmov", [lit(day) for day in SNAPSHOT_CUTS]
    ):
        futures_history.load_snapshots(batch, output)
    return futures_history.history_table(spark, output).read()


FUTURES_POSITION_HISTORY_SQL = """
WITH days AS (SELECT DISTINCT dt_datmov FROM futures WHERE dt_datmov IS NOT NULL),
held AS (
    SELECT client_id, cd_commod, cd_serie, dt_datmov, sum(qt_posatu) AS quantity FROM futures
    WHERE client_id IS NOT NULL AND cd_commod IS NOT NULL AND cd_serie IS NOT NULL GROUP BY ALL
),
daily AS (
    SELECT client_id, cd_commod, cd_serie, dt_datmov, coalesce(held.quantity, 0) AS today,
           lag(today) OVER (PARTITION BY client_id, cd_commod, cd_serie ORDER BY dt_datmov) AS was
    FROM (SELECT DISTINCT client_id, cd_commod, cd_serie FROM held) CROSS JOIN days
    LEFT JOIN held USING (client_id, cd_commod, cd_serie, dt_datmov)
)
SELECT client_id, cd_commod, cd_serie, dt_datmov AS valid_from,
       lead(dt_datmov) OVER (
           PARTITION BY client_id, cd_commod, cd_serie ORDER BY dt_datmov
       ) AS valid_to,
       today AS quantity,
       CASE WHEN was IS NULL THEN 'initial' WHEN was = 0 THEN 'opened'
            WHEN sign(was) <> sign(today) THEN 'reversed'
            WHEN abs(today) > abs(was) THEN 'increased' ELSE 'reduced' END AS movement
FROM daily WHERE today IS DISTINCT FROM was QUALIFY today <> 0
"""


def _split_nav_loads(nav: DataFrame) -> list[DataFrame]:
    return _split_into_batches(
        nav, "loaded_at", [local_timestamp_literal(ts) for ts in LOAD_CUTS]
    )


def _split_into_batches(
    rows: DataFrame, column: str, bounds: list[Column]
) -> list[DataFrame]:
    value = col(column)
    between = [(value >= start) & (value < end) for start, end in pairwise(bounds)]
    return [
        rows.filter(cond) for cond in (value < bounds[0], *between, value >= bounds[-1])
    ]
