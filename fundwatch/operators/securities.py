"""Aggregate the broker's book by security, across all clients."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    when,
)

from fundwatch.functions.amounts import sum_amounts, sum_amounts_if
from fundwatch.relational import union_all

# HyperLogLog sketch with 2^14 registers: at most 16 KB per security, with a 0.8% standard error.
HOLDER_SKETCH_BITS = 14


def combine_loans(lent: DataFrame, borrowed: DataFrame) -> DataFrame:
    """Union both loan tables into ``side, client_id, cod_isin, quantity, rate``.

    Only loans with a security and a positive quantity are kept.
    """
    sides = {"lent": (lent, "qtde_acoe"), "borrowed": (borrowed, "qtde_acoe_orig")}
    loans = union_all(
        table.select(
            lit(side).alias("side"),
            "client_id",
            "cod_isin",
            col(quantity_col).alias("quantity"),
            col("taxa_remu").alias("rate"),
        )
        for side, (table, quantity_col) in sides.items()
    )
    return loans.filter(col("cod_isin").isNotNull() & (col("quantity") > 0))


def lending_book(lent: DataFrame, borrowed: DataFrame) -> DataFrame:
    """Return each side's quantity, client count and quantity-weighted annual rate per security."""
    quantity, rate = col("quantity"), col("rate")
    per_client = (
        combine_loans(lent, borrowed)
        .groupBy("cod_isin", "side", "client_id")
        .agg(
            F.sum(quantity).alias("quantity"),
            F.sum(when(rate.isNotNull(), quantity.cast("double"))).alias("weight"),
            F.sum(quantity.cast("double") * rate.cast("double")).alias("weighted_rate"),
        )
    )

    def when_side(side: str, col_name: str) -> Column:
        return when(col("side") == side, col(col_name))

    def weighted_avg_rate(side: str) -> Column:
        return F.sum(when_side(side, "weighted_rate")) / F.sum(
            when_side(side, "weight")
        )

    return per_client.groupBy("cod_isin").agg(
        sum_amounts(when_side("lent", "quantity")).alias("lent_qty"),
        sum_amounts(when_side("borrowed", "quantity")).alias("borrowed_qty"),
        count(when_side("lent", "client_id")).alias("lender_count"),
        count(when_side("borrowed", "client_id")).alias("borrower_count"),
        weighted_avg_rate("lent").alias("lent_rate"),
        weighted_avg_rate("borrowed").alias("borrowed_rate"),
    )


def entitlement_schedule(entitlements: DataFrame, as_of: date) -> DataFrame:
    """Sum entitlements per security as overdue, due within a month, due later and undated."""
    due_date = col("data_deb_subs")
    amount = col("val_prov")
    as_of_date = lit(as_of)
    horizon = add_months(as_of_date, 1)
    return (
        entitlements.filter(col("cod_isin").isNotNull())
        .groupBy("cod_isin")
        .agg(
            count_distinct("client_id").alias("client_count"),
            sum_amounts_if(due_date < as_of_date, amount).alias("overdue"),
            sum_amounts_if(due_date.between(as_of_date, horizon), amount).alias(
                "due_soon"
            ),
            sum_amounts_if(due_date > horizon, amount).alias("due_later"),
            sum_amounts_if(due_date.isNull(), amount).alias("undated"),
            F.min(when(due_date >= as_of_date, due_date)).alias("next_due"),
        )
    )


def approx_security_holders(tables: Iterable[DataFrame]) -> DataFrame:
    """Return the row count and approximate distinct client count per security across ``tables``.

    Tasks shuffle one mergeable HyperLogLog sketch per security instead of the client ids.
    """
    rows = union_all(table.select("cod_isin", "client_id") for table in tables).dropna()
    client_estimate = hll_sketch_estimate(
        hll_sketch_agg("client_id", HOLDER_SKETCH_BITS)
    )
    return rows.groupBy("cod_isin").agg(
        count("*").alias("row_count"), client_estimate.alias("client_estimate")
    )
