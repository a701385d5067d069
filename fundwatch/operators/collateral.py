"""Reconcile clients' pledged collateral with their reported deposits and requirements."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from fundwatch.functions.amounts import TOTAL_TYPE, zero_if_null, sum_amounts
from fundwatch.relational import lookup, union_all

# Inclusive upper bound of each maturity bucket, in days from the report date.
MATURITY_BUCKETS = {"expired": -1, "month": 30, "year": 365}


def current_collateral(collateral: DataFrame) -> DataFrame:
    """Return ``client_id, id, required, deposited`` from each client's latest row.

    The latest row has the highest id. Ties are broken by highest requirement, then highest deposit,
    so the result is deterministic in both batch and streaming queries. Null amounts become 0.
    """
    latest_row = F.max(struct("id", "garantia_requerida", "garantia_depositada"))
    return (
        collateral.filter(col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(latest_row.alias("newest"))
        .select(
            "client_id",
            "newest.id",
            zero_if_null(col("newest.garantia_requerida")).alias("required"),
            zero_if_null(col("newest.garantia_depositada")).alias("deposited"),
        )
    )


def shortfall() -> Column:
    """Return ``required - deposited``, floored at zero, for rows of ``current_collateral``."""
    return greatest(col("required") - col("deposited"), lit(0)).cast(TOTAL_TYPE)


def current_collateral_items(items: DataFrame) -> DataFrame:
    """Return the pledged items on each client's latest position date, without exact duplicates."""
    dated = items.dropna(subset=["client_id", "dataposicao"])
    latest_dates = dated.groupBy("client_id").agg(
        F.max("dataposicao").alias("dataposicao")
    )
    return lookup(dated.distinct(), latest_dates, ["client_id", "dataposicao"])


def collateral_reconciliation(collateral: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each client's shortfall and the difference between deposited and pledged amounts.

    Includes every client in either table, even if none of their items has a position date.
    """
    pledged = current_collateral_items(items).select(
        "client_id", "dataposicao", "valor"
    )
    undated = items.filter(isnull("dataposicao")).select("client_id").dropna()
    combined = union_all([current_collateral(collateral), pledged, undated])
    unexplained = zero_if_null(col("deposited")) - zero_if_null(col("valor"))
    return combined.groupBy("client_id").agg(
        sum_amounts("deposited").alias("deposited"),
        sum_amounts("required").alias("required"),
        count("dataposicao").alias("item_count"),
        sum_amounts("valor").alias("pledged"),
        sum_amounts(unexplained).alias("unexplained"),
        sum_amounts(shortfall()).alias("shortfall"),
    )


def collateral_maturity_ladder(items: DataFrame, as_of: date) -> DataFrame:
    """Group ``current_collateral_items`` by asset type and maturity to show what to replace."""
    days_to_maturity = datediff("datavencimento", lit(as_of))
    bucket = when(days_to_maturity.isNull(), "undated")
    for name, max_days in MATURITY_BUCKETS.items():
        bucket = bucket.when(days_to_maturity <= max_days, name)
    return (
        current_collateral_items(items)
        .fillna({"tipo": "unknown"})
        .groupBy("tipo", bucket.otherwise("later").alias("bucket"))
        .agg(
            count("*").alias("item_count"),
            count_distinct("client_id").alias("client_count"),
            sum_amounts("valor").alias("pledged_value"),
        )
    )
