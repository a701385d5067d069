"""Incrementally update twelve-month returns as prices arrive and month-end observations change."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fundwatch.functions.amounts import PRICE_TYPE
from fundwatch.operators.returns import period_returns, return_periods
from fundwatch.rules import FIRST_RETURN_YEAR
from fundwatch.sources.keyed_table import KeyedTable
from fundwatch.sources.schemas import DATE, ID, REAL, schema_of
from fundwatch.streaming.runner import start_table_stream

RETURNS_SCHEMA = schema_of(
    fund_id=ID,
    month_start=DATE,
    start_date=DATE,
    end_date=DATE,
    start_nav=PRICE_TYPE,
    end_nav=PRICE_TYPE,
    return_pct=REAL,
)


def returns_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the returns table, keyed by fund and month because ``start_date`` can change."""
    return KeyedTable(spark, target, RETURNS_SCHEMA, keys=["fund_id", "month_start"])


def maintain_returns(
    nav: DataFrame,
    target: str,
    checkpoint: str,
    interval: str | None = None,
    min_year: int = FIRST_RETURN_YEAR,
) -> StreamingQuery:
    """Start a query that updates ``returns_table`` from a stream of NAV rows.

    Each batch upserts the affected months and the same months a year earlier. A month is deleted
    once its last observation falls on a weekend.
    """
    table = returns_table(nav.sparkSession, target)
    returns_df = period_returns(return_periods(nav, min_year=min_year))
    process_batch = partial(table.upsert, remove_if=~col("reportable"))
    return start_table_stream(
        table, returns_df, process_batch, checkpoint, "update", interval
    )
