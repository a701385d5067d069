"""Extracts of the eight position tables for watchlist clients.

Values pass through unchanged, with no aggregation. ``clients`` is a list of ids or a DataFrame
with a ``client_id`` column; duplicate client ids do not produce duplicate rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fundwatch.relational import lookup
from fundwatch.sources.client_rows import ClientIds
from fundwatch.sources.schemas import SCHEMAS

# Column suffixes that distinguish the three consolidated extracts, and the columns left unsuffixed.
EQUITY_SUFFIX = "_aot"
LENT_SUFFIX = "_btcdoad"
BORROWED_SUFFIX = "_btctoma"
UNSUFFIXED_COLUMNS = ("client_id", "nome_cli")


def filter_by_clients(df: DataFrame, clients: ClientIds) -> DataFrame:
    """Filter to ``clients``, using predicate pushdown for a list or a semi join for a DataFrame."""
    if isinstance(clients, DataFrame):
        client_ids = clients.select("client_id").distinct()
        return lookup(df, client_ids, "client_id", "left_semi").select(*df.columns)
    return df.filter(col("client_id").isin(sorted({int(client) for client in clients})))


def with_watchlist_flag(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add a ``watched`` column indicating whether the client is on the watchlist."""
    watched = watchlist.select("client_id").distinct().withColumn("watched", lit(True))
    flagged = lookup(df, watched, "client_id", "left").fillna({"watched": False})
    return flagged.select(*df.columns, "watched")


def equity_positions(equity: DataFrame, clients: ClientIds) -> DataFrame:
    """Extract share, option and forward positions."""
    return _extract(equity, "equity", clients, EQUITY_SUFFIX)


def entitlement_positions(entitlements: DataFrame, clients: ClientIds) -> DataFrame:
    """Extract dividends and similar entitlements, whether past, future or undated."""
    return _extract(entitlements, "entitlements", clients)


def futures_positions(futures: DataFrame, clients: ClientIds) -> DataFrame:
    """Extract futures positions and cash adjustments for all trading days."""
    return _extract(futures, "futures", clients)


def fund_holdings(holdings: DataFrame, clients: ClientIds) -> DataFrame:
    """Extract fund holdings, using the names ``fundo`` and ``cd_fundo`` that consumers expect."""
    client_holdings = _extract(holdings, "holdings", clients)
    return client_holdings.withColumnsRenamed(
        {"fund_code": "fundo", "fund_short_name": "cd_fundo"}
    )


def collateral_summary(collateral: DataFrame, clients: ClientIds) -> DataFrame:
    """Extract deposited and required collateral, including historical rows."""
    return _extract(collateral, "collateral", clients)


def collateral_detail(collateral_items: DataFrame, clients: ClientIds) -> DataFrame:
    """Extract assets pledged as collateral for all position dates."""
    return _extract(collateral_items, "collateral_items", clients)


def lent_positions(lent: DataFrame, clients: ClientIds) -> DataFrame:
    """Extract lent securities."""
    return _extract(lent, "lent", clients, LENT_SUFFIX)


def borrowed_positions(borrowed: DataFrame, clients: ClientIds) -> DataFrame:
    """Extract borrowed securities."""
    return _extract(borrowed, "borrowed", clients, BORROWED_SUFFIX)


# Maps each position table to its extract function.
EXTRACTS: dict[str, Callable[[DataFrame, ClientIds], DataFrame]] = {
    "equity": equity_positions,
    "entitlements": entitlement_positions,
    "futures": futures_positions,
    "holdings": fund_holdings,
    "collateral": collateral_summary,
    "collateral_items": collateral_detail,
    "lent": lent_positions,
    "borrowed": borrowed_positions,
}
POSITION_TABLES = tuple(EXTRACTS)


def _extract(
    df: DataFrame, table: str, clients: ClientIds, suffix: str = ""
) -> DataFrame:
    columns = SCHEMAS[table].names
    output_cols = [
        name if name in UNSUFFIXED_COLUMNS else name + suffix for name in columns
    ]
    return filter_by_clients(df.select(*columns), clients).toDF(*output_cols)
