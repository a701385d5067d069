"""Maintain a snapshot of each fund's latest price and freshness status (fresh, stale or silent)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundwatch.functions.amounts import PRICE_TYPE
from fundwatch.operators.monitoring import with_freshness
from fundwatch.operators.prices import latest_price_per_fund, price_rows
from fundwatch.sources.folders import Scratch
from fundwatch.sources.keyed_table import KeyedTable
from fundwatch.sources.schemas import DATE, TEXT, schema_of
from fundwatch.streaming.runner import start_table_stream

LATEST_SCHEMA = schema_of(fund_code=TEXT, nav_date=DATE, nav=PRICE_TYPE, status=TEXT)


def latest_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the snapshot table, with one row per fund that has ever had a price."""
    return KeyedTable(spark, target, LATEST_SCHEMA, keys=["fund_code"])


def maintain_latest(
    nav: DataFrame, target: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``latest_table`` from a stream of NAV rows.

    A fund's freshness depends on data from *other* funds, so each batch recomputes every status.
    """
    table = latest_table(nav.sparkSession, target)

    def process_batch(snapshot_df: DataFrame) -> None:
        with Scratch(snapshot_df.sparkSession) as scratch:
            table.replace(with_freshness(scratch.save(snapshot_df)))

    latest_df = latest_price_per_fund(price_rows(nav))
    return start_table_stream(
        table, latest_df, process_batch, checkpoint, "complete", interval
    )
