"""Queries for the eight position extracts, filtered to watchlist clients."""

from pyspark.sql import DataFrame, SparkSession

from fundwatch.operators import positions
from fundwatch.queries.definitions import WATCHED
from fundwatch.queries.standard import tables


def equity_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return share, option and forward positions."""
    return positions.equity_positions(*tables(spark, data_dir, "equity", "watchlist"))


EQUITY_POSITIONS_SQL = f"""
SELECT client_id, idt_ativ AS idt_ativ_aot, nome_cli, cod_isin AS cod_isin_aot,
       tipo_merc AS tipo_merc_aot, cod_neg AS cod_neg_aot,
       qtde_tot AS qtde_tot_aot, qtde_disp AS qtde_disp_aot
FROM equity WHERE {WATCHED}
"""


def entitlement_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dividends and similar entitlements."""
    return positions.entitlement_positions(
        *tables(spark, data_dir, "entitlements", "watchlist")
    )


ENTITLEMENT_POSITIONS_SQL = f"SELECT * FROM entitlements WHERE {WATCHED}"


def futures_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return futures positions and daily adjustments."""
    return positions.futures_positions(*tables(spark, data_dir, "futures", "watchlist"))


FUTURES_POSITIONS_SQL = f"SELECT * FROM futures WHERE {WATCHED}"


def fund_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fund units held, with invested, booked and redemption values."""
    return positions.fund_holdings(*tables(spark, data_dir, "holdings", "watchlist"))


FUND_HOLDINGS_SQL = f"""
SELECT * RENAME (fund_code AS fundo, fund_short_name AS cd_fundo) FROM holdings WHERE {WATCHED}
"""


def collateral_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deposited and required collateral amounts."""
    return positions.collateral_summary(
        *tables(spark, data_dir, "collateral", "watchlist")
    )


COLLATERAL_SUMMARY_SQL = f"SELECT * FROM collateral WHERE {WATCHED}"


def collateral_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets pledged as collateral."""
    return positions.collateral_detail(
        *tables(spark, data_dir, "collateral_items", "watchlist")
    )


COLLATERAL_DETAIL_SQL = f"SELECT * FROM collateral_items WHERE {WATCHED}"


def lent_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions in lent securities."""
    return positions.lent_positions(*tables(spark, data_dir, "lent", "watchlist"))


LENT_POSITIONS_SQL = rf"""
SELECT client_id, COLUMNS(* EXCLUDE client_id) AS '\0_btcdoad' FROM lent WHERE {WATCHED}
"""


def borrowed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions in borrowed securities."""
    return positions.borrowed_positions(
        *tables(spark, data_dir, "borrowed", "watchlist")
    )


BORROWED_POSITIONS_SQL = rf"""
SELECT client_id, COLUMNS(* EXCLUDE client_id) AS '\0_btctoma' FROM borrowed WHERE {WATCHED}
"""
