"""Aggregations of the position tables by client and by security."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundwatch.operators import collateral, exposure, securities
from fundwatch.operators.positions import POSITION_TABLES
from fundwatch.queries.definitions import CURRENT_COLLATERAL, CURRENT_ITEMS
from fundwatch.queries.standard import AS_OF, table, tables
from fundwatch.sources.catalog import Sources


def client_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per watchlist client with totals from all eight position tables."""
    sources = Sources.at(spark, data_dir).read_all([*POSITION_TABLES, "watchlist"])
    return exposure.client_exposure(sources, sources["watchlist"])


_OWN = "WHERE client_id = w.client_id"

CLIENT_EXPOSURE_SQL = f"""
WITH {CURRENT_COLLATERAL}, {CURRENT_ITEMS}
SELECT client_id,
    {" + ".join(f"(SELECT count(*) FROM {name} {_OWN})" for name in POSITION_TABLES)}
        AS position_rows,
    (SELECT coalesce(sum(qtde_tot), 0) FROM equity {_OWN}) AS equity_qty,
    (SELECT coalesce(sum(val_prov), 0) FROM entitlements {_OWN}) AS entitlement_value,
    (SELECT coalesce(sum(vl_ajupos), 0) FROM futures {_OWN}) AS futures_adjustment,
    (SELECT coalesce(sum(valorcorrigido), 0) FROM holdings {_OWN}) AS holdings_value,
    (SELECT coalesce(sum(val_liq), 0) FROM lent {_OWN}) AS lent_net,
    (SELECT coalesce(sum(val_liq), 0) FROM borrowed {_OWN}) AS borrowed_net,
    (SELECT coalesce(sum(garantia_requerida), 0) FROM current_collateral {_OWN})
        AS collateral_required,
    (SELECT coalesce(sum(valor), 0) FROM current_items {_OWN}) AS pledged_value
FROM (SELECT DISTINCT client_id FROM watchlist) w
"""


def net_security_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's net quantity per security from shares held, lent and borrowed."""
    return exposure.net_security_positions(
        *tables(spark, data_dir, "equity", "lent", "borrowed")
    )


NET_SECURITY_POSITIONS_SQL = """
WITH
h AS (
    SELECT client_id, cod_isin, sum(qtde_tot) AS qty
    FROM equity WHERE tipo_merc IN ('VIS', 'FRA') GROUP BY ALL
),
l AS (SELECT client_id, cod_isin, sum(qtde_acoe) AS qty FROM lent GROUP BY ALL),
b AS (SELECT client_id, cod_isin, sum(qtde_acoe_orig) AS qty FROM borrowed GROUP BY ALL)
SELECT client_id, cod_isin, coalesce(h.qty, 0) AS held_qty, coalesce(l.qty, 0) AS lent_qty,
       coalesce(b.qty, 0) AS borrowed_qty, held_qty + lent_qty - borrowed_qty AS net_qty
FROM h FULL JOIN l USING (client_id, cod_isin) FULL JOIN b USING (client_id, cod_isin)
WHERE client_id IS NOT NULL AND cod_isin IS NOT NULL
"""


def futures_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's daily and cumulative futures adjustments, with open contracts."""
    return exposure.futures_settlement(table(spark, data_dir, "futures"))


FUTURES_SETTLEMENT_SQL = """
SELECT client_id, dt_datmov,
       sum(greatest(qt_posatu, 0)) AS long_contracts,
       sum(greatest(-qt_posatu, 0)) AS short_contracts,
       coalesce(sum(vl_ajupos), 0) AS adjustment,
       (SELECT coalesce(sum(vl_ajupos), 0) FROM futures
        WHERE client_id = f.client_id AND dt_datmov <= f.dt_datmov) AS running_adjustment
FROM futures f WHERE client_id IS NOT NULL AND dt_datmov IS NOT NULL GROUP BY client_id, dt_datmov
"""


def collateral_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each client's deposited collateral with pledged assets and the required amount."""
    totals, items = tables(spark, data_dir, "collateral", "collateral_items")
    return collateral.collateral_reconciliation(totals, items)


COLLATERAL_RECONCILIATION_SQL = f"""
WITH {CURRENT_COLLATERAL}, {CURRENT_ITEMS},
clients AS (SELECT client_id FROM collateral UNION SELECT client_id FROM collateral_items),
items AS (SELECT client_id, count(*) AS n, sum(valor) AS worth FROM current_items GROUP BY ALL)
SELECT client_id,
       coalesce(garantia_depositada, 0)::DECIMAL(38, 8) AS deposited,
       coalesce(garantia_requerida, 0)::DECIMAL(38, 8) AS required,
       coalesce(n, 0) AS item_count, coalesce(worth, 0) AS pledged,
       deposited - pledged AS unexplained, greatest(required - deposited, 0) AS shortfall
FROM clients LEFT JOIN current_collateral USING (client_id) LEFT JOIN items USING (client_id)
WHERE client_id IS NOT NULL
"""


def collateral_maturity_ladder(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate pledged value by asset type and time to maturity."""
    return collateral.collateral_maturity_ladder(
        table(spark, data_dir, "collateral_items"), as_of
    )


COLLATERAL_MATURITY_LADDER_SQL = f"""
WITH {CURRENT_ITEMS},
dated AS (SELECT *, datavencimento - DATE '2022-03-11' AS days_left FROM current_items)
SELECT coalesce(tipo, 'unknown') AS tipo,
       CASE WHEN days_left > 365 THEN 'later' WHEN days_left > 30 THEN 'year'
            WHEN days_left >= 0 THEN 'month' WHEN days_left < 0 THEN 'expired'
            ELSE 'undated' END AS bucket,
       count(*) AS item_count, count(DISTINCT client_id) AS client_count,
       coalesce(sum(valor), 0) AS pledged_value
FROM dated GROUP BY 1, 2
"""


def lending_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lent and borrowed positions per security."""
    return securities.lending_book(*tables(spark, data_dir, "lent", "borrowed"))


_LENDING_SIDE = """
SELECT cod_isin, sum({quantity}) AS qty, count(DISTINCT client_id) AS clients,
       weighted_avg(taxa_remu::DOUBLE, {quantity}::DOUBLE) AS rate
FROM {side} WHERE cod_isin IS NOT NULL AND {quantity} > 0 GROUP BY cod_isin
"""

LENDING_BOOK_SQL = f"""
WITH l AS ({_LENDING_SIDE.format(side="lent", quantity="qtde_acoe")}),
     b AS ({_LENDING_SIDE.format(side="borrowed", quantity="qtde_acoe_orig")})
SELECT cod_isin, coalesce(l.qty, 0) AS lent_qty, coalesce(b.qty, 0) AS borrowed_qty,
       coalesce(l.clients, 0) AS lender_count, coalesce(b.clients, 0) AS borrower_count,
       l.rate AS lent_rate, b.rate AS borrowed_rate
FROM l FULL JOIN b USING (cod_isin)
"""


def entitlement_schedule(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate dividends and other entitlements per security, bucketed by due date."""
    return securities.entitlement_schedule(
        table(spark, data_dir, "entitlements"), as_of
    )


ENTITLEMENT_SCHEDULE_SQL = """
WITH claims AS (SELECT *, data_deb_subs - DATE '2022-03-11' AS days_left FROM entitlements)
SELECT cod_isin, count(DISTINCT client_id) AS client_count,
       coalesce(sum(val_prov) FILTER (days_left < 0), 0) AS overdue,
       coalesce(sum(val_prov) FILTER (days_left BETWEEN 0 AND 31), 0) AS due_soon,
       coalesce(sum(val_prov) FILTER (days_left > 31), 0) AS due_later,
       coalesce(sum(val_prov) FILTER (days_left IS NULL), 0) AS undated,
       min(data_deb_subs) FILTER (days_left >= 0) AS next_due
FROM claims WHERE cod_isin IS NOT NULL GROUP BY cod_isin
"""


def approx_security_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct client count per security."""
    position_tables = tables(
        spark, data_dir, "equity", "entitlements", "lent", "borrowed"
    )
    return securities.approx_security_holders(position_tables)
