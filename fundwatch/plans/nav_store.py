"""The deduplicated NAV table: one value per fund, series and date, upserted from each load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from fundwatch.functions.amounts import PRICE_TYPE
from fundwatch.relational import prepare_for_shuffle
from fundwatch.sources.folders import Scratch
from fundwatch.sources.keyed_table import KeyedTable
from fundwatch.sources.schemas import DATE, ID, TEXT, schema_of

STORE_KEYS = ["fund_id", "series", "nav_date"]
STORE_SCHEMA = schema_of(
    fund_id=ID,
    series=TEXT,
    nav_date=DATE,
    nav=PRICE_TYPE,
    first_load_date=DATE,
    last_load_date=DATE,
)


def nav_store(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the deduplicated NAV table in ``folder``, partitioned by the month of ``nav_date``."""
    return KeyedTable(spark, folder, STORE_SCHEMA, STORE_KEYS, date_key="nav_date")


def merge_load(batch: DataFrame, folder: str) -> None:
    """Upsert a batch of NAV rows, for any series and date, into the table.

    Each key keeps its maximum value and its first and last load dates, so the merge is idempotent
    and independent of load order. Only the affected month partitions are read, and only keys in
    the batch are written. A single shuffle into bounded-size tasks handles both deduplication and
    partitioning by month.
    """
    table = nav_store(batch.sparkSession, folder)
    load_date = col("loaded_at").cast("date")
    incoming = batch.dropna(subset=[*STORE_KEYS, "nav"]).select(
        *STORE_KEYS,
        "nav",
        load_date.alias("first_load_date"),
        load_date.alias("last_load_date")
    )
    with Scratch(batch.sparkSession) as scratch:
        # Materialize so the lookup and merge see the same keys even if the source is still growing.
        incoming, num_partitions = prepare_for_shuffle(
            scratch.save_for_shuffle(incoming), "fund_id", _deduplicate_by_key
        )
        combined = (
            incoming.unionByName(scratch.save_for_shuffle(table.lookup(incoming)))
            .withColumn("month", trunc("nav_date", "month"))
            .repartitionByRange(num_partitions, "month", *STORE_KEYS)
        )
        table.upsert(_deduplicate_by_key(combined, "month"), arranged=True)


def _deduplicate_by_key(rows: DataFrame, *within: str) -> DataFrame:
    return rows.groupBy(*within, *STORE_KEYS).agg(
        F.max("nav").alias("nav"),
        F.min("first_load_date").alias("first_load_date"),
        F.max("last_load_date").alias("last_load_date"),
    )
