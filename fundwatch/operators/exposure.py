"""Totals per client across the position tables.

Tables are unioned and aggregated rather than joined. This avoids join fan-out and lets partial
aggregation reduce skewed client keys before the shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit

from fundwatch.functions.amounts import sum_amounts, sum_amounts_if
from fundwatch.operators.collateral import current_collateral, current_collateral_items
from fundwatch.operators.positions import POSITION_TABLES
from fundwatch.relational import union_all

# Table name -> (source column, output column), for tables that are summed over all rows.
SUMMED_COLUMNS = {
    "equity": ("qtde_tot", "equity_qty"),
    "entitlements": ("val_prov", "entitlement_value"),
    "futures": ("vl_ajupos", "futures_adjustment"),
    "holdings": ("valorcorrigido", "holdings_value"),
    "lent": ("val_liq", "lent_net"),
    "borrowed": ("val_liq", "borrowed_net"),
}

# Markets in which an equity row represents owned shares: spot and odd lot.
SHARE_MARKETS = ("VIS", "FRA")


def client_exposure(
    positions: Mapping[str, DataFrame], watchlist: DataFrame
) -> DataFrame:
    """Return totals from all eight tables for each watchlist client, even those with no positions.

    ``positions`` maps table names to source DataFrames. The two collateral totals use only the
    client's current rows; ``position_rows`` and the other totals use all rows.
    """
    dfs = [watchlist.select("client_id", lit(True).alias("watched"))]
    for table in POSITION_TABLES:
        columns = [col("client_id"), lit(True).alias("is_position")]
        if table in SUMMED_COLUMNS:
            source_col, output_col = SUMMED_COLUMNS[table]
            columns.append(col(source_col).alias(output_col))
        dfs.append(positions[table].select(*columns))
    dfs.append(
        current_collateral(positions["collateral"]).select("client_id", "required")
    )
    dfs.append(
        current_collateral_items(positions["collateral_items"]).select(
            "client_id", "valor"
        )
    )

    return (
        union_all(dfs)
        .groupBy("client_id")
        .agg(
            bool_or("watched").alias("watched"),
            count("is_position").alias("position_rows"),
            *[sum_amounts(name).alias(name) for _, name in SUMMED_COLUMNS.values()],
            sum_amounts("required").alias("collateral_required"),
            sum_amounts("valor").alias("pledged_value"),
        )
        .filter("watched")
        .drop("watched")
    )


def net_security_positions(
    equity: DataFrame, lent: DataFrame, borrowed: DataFrame
) -> DataFrame:
    """Compute the net quantity per client and security: held plus lent minus borrowed."""
    group_keys = ["client_id", "cod_isin"]
    shares = equity.filter(col("tipo_merc").isin(*SHARE_MARKETS))
    combined = union_all(
        [
            shares.select(*group_keys, col("qtde_tot").alias("held")),
            lent.select(*group_keys, col("qtde_acoe").alias("lent")),
            borrowed.select(*group_keys, col("qtde_acoe_orig").alias("borrowed")),
        ]
    )
    return (
        combined.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            sum_amounts("held").alias("held_qty"),
            sum_amounts("lent").alias("lent_qty"),
            sum_amounts("borrowed").alias("borrowed_qty"),
            sum_amounts(coalesce(col("held"), col("lent"), -col("borrowed"))).alias(
                "net_qty"
            ),
        )
    )


def futures_settlement(futures: DataFrame) -> DataFrame:
    """Compute open contracts, the adjustment and its running total per client and trading day.

    The window runs over daily aggregates, so each partition has at most one row per day.
    """
    group_keys = ["client_id", "dt_datmov"]
    contracts = col("qt_posatu")
    running_window = Window.partitionBy("client_id").orderBy("dt_datmov")
    return (
        futures.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            sum_amounts_if(contracts > 0, contracts).alias("long_contracts"),
            sum_amounts_if(contracts < 0, -contracts).alias("short_contracts"),
            sum_amounts("vl_ajupos").alias("adjustment"),
        )
        .withColumn("running_adjustment", F.sum("adjustment").over(running_window))
    )
