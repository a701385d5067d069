"""Snapshot table of each fund's latest price, refreshed for each report date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fundwatch.functions.amounts import PRICE_TYPE
from fundwatch.operators.prices import latest_prices
from fundwatch.sources.keyed_table import KeyedTable
from fundwatch.sources.schemas import DATE, TEXT, schema_of

SNAPSHOT_SCHEMA = schema_of(fund_code=TEXT, nav_date=DATE, nav=PRICE_TYPE)


def snapshot_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the snapshot table in ``folder``, which is empty until the first refresh."""
    return KeyedTable(spark, folder, SNAPSHOT_SCHEMA, keys=["fund_code"])


def refresh_snapshot(nav: DataFrame, as_of: date, folder: str) -> DataFrame:
    """Refresh the snapshot to ``as_of`` and return the ``diff_snapshots`` result.

    Only changed funds are written, in a single batch. Readers see the previous snapshot until the
    write commits, and the refresh is idempotent.
    """
    table = snapshot_table(nav.sparkSession, folder)
    previous = table.read()
    action = col("action")
    changes = diff_snapshots(previous, latest_prices(nav, as_of)).filter(
        action != "unchanged"
    )
    table.upsert(changes, remove_if=action == "removed")
    return diff_snapshots(previous, table.read())


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each fund's old and new price, marked as inserted, removed, updated or unchanged."""
    is_unchanged = (col("old_date") == col("nav_date")) & (col("old_nav") == col("nav"))
    action = (
        when(col("old_date").isNull(), "inserted")
        .when(col("nav_date").isNull(), "removed")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    renamed = old.withColumnsRenamed({"nav_date": "old_date", "nav": "old_nav"})
    return renamed.join(new, "fund_code", "full").withColumn("action", action)
