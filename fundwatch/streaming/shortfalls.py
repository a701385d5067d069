"""Maintain a table of clients whose latest deposited collateral is below the required amount."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from fundwatch.functions.amounts import TOTAL_TYPE
from fundwatch.operators.collateral import current_collateral, shortfall
from fundwatch.operators.positions import with_watchlist_flag
from fundwatch.sources.keyed_table import KeyedTable
from fundwatch.sources.schemas import ID, schema_of
from fundwatch.streaming.runner import start_table_stream

SHORTFALLS_SCHEMA = schema_of(
    client_id=ID, id=ID, shortfall=TOTAL_TYPE, watched=BooleanType()
)


def shortfalls_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the shortfalls table, where ``id`` identifies the client's current collateral row."""
    return KeyedTable(spark, target, SHORTFALLS_SCHEMA, keys=["client_id"])


def maintain_shortfalls(
    collateral: DataFrame,
    watchlist: DataFrame,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``shortfalls_table`` from a stream of collateral rows.

    The state store keeps every client's latest row, even when there is no shortfall, so an older,
    late-arriving row cannot reinstate a resolved shortfall.
    """
    table = shortfalls_table(collateral.sparkSession, target)

    def process_batch(batch_df: DataFrame) -> None:
        table.upsert(
            with_watchlist_flag(batch_df, watchlist), remove_if=col("shortfall") == 0
        )

    latest_df = current_collateral(collateral).withColumn("shortfall", shortfall())
    return start_table_stream(
        table, latest_df, process_batch, checkpoint, "update", interval
    )
