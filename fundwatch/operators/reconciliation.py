"""Reconcile fund codes between the price system and the directory, and suggest remappings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, log, sequence, when, zeroifnull

from fundwatch.functions.amounts import sum_amounts, is_value_within_tolerance
from fundwatch.relational import lookup

# A booked unit price matches a fund's price within a relative tolerance of 1 / PRICE_MATCH_PARTS.
PRICE_MATCH_PARTS = 1_000_000


def fund_code_reconciliation(snapshot: DataFrame, code_owners: DataFrame) -> DataFrame:
    """Return one row per code in either system, with a ``status`` showing how reports treat it.

    ``unmapped`` funds are dropped from enriched tables and ``unpriced`` ones from the price list.
    ``ambiguous`` (several tax ids) and ``repeated`` (several entries) funds appear more than once.
    ``code_owners`` is the output of ``directory.code_owners``.
    """
    tax_id_count = zeroifnull("tax_id_count")
    entry_count = zeroifnull("entry_count")
    status = (
        when(tax_id_count == 0, "unmapped")
        .when(col("nav_date").isNull(), "unpriced")
        .when(tax_id_count > 1, "ambiguous")
        .when(entry_count > 1, "repeated")
        .otherwise("matched")
    )
    return snapshot.join(code_owners, "fund_code", "full").select(
        "fund_code",
        col("nav_date").alias("last_date"),
        tax_id_count.alias("tax_id_count"),
        entry_count.alias("entry_count"),
        status.alias("status"),
    )


def remap_candidates(
    snapshot: DataFrame, code_owners: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Pair unmapped funds with unpriced ones whose holdings are booked at the same unit price.

    Such a pair is probably one fund under two codes. Prices are put in log-scale buckets slightly
    wider than the tolerance, so each target joins only to the distinct prices in its own and the
    two adjacent buckets. Source funds are joined back only after the exact tolerance check.

    ``snapshot`` is used three times, so pass a materialised DataFrame.
    """
    sources = (
        snapshot.filter(col("nav") > 0)
        .join(code_owners, "fund_code", "left_anti")
        .select(col("fund_code").alias("source_code"), "nav")
    )
    prices = (
        sources.select("nav").distinct().withColumn("band", _price_bucket(col("nav")))
    )

    units = col("units")
    booked_value = col("booked_value")
    target_bucket = _price_bucket(booked_value.cast("double") / units.cast("double"))
    targets = (
        holdings.filter((col("qtdcotas") > 0) & (col("valorcorrigido") > 0))
        .groupBy("fund_code")
        .agg(
            sum_amounts("qtdcotas").alias("units"),
            sum_amounts("valorcorrigido").alias("booked_value"),
        )
        .join(
            code_owners.select("fund_code").join(snapshot, "fund_code", "left_anti"),
            "fund_code",
        )
        .withColumnRenamed("fund_code", "target_code")
        .withColumn("band", explode(sequence(target_bucket - 1, target_bucket + 1)))
    )
    is_match = is_value_within_tolerance(
        units, col("nav"), booked_value, booked_value, PRICE_MATCH_PARTS
    )
    pairs = lookup(lookup(targets, prices, "band").filter(is_match), sources, "nav")
    return pairs.select("source_code", "target_code", "nav", "units", "booked_value")


def _price_bucket(price: Column) -> Column:
    return floor(log(price.cast("double")) * PRICE_MATCH_PARTS / 1.01)
