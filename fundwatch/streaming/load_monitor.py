"""Hourly NAV ingestion metrics for detecting feed outages, invalid data and late arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, hour, isnotnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from fundwatch.functions.codes import equals_exactly
from fundwatch.functions.dates import evening_deadline
from fundwatch.rules import PRICE_SERIES
from fundwatch.sources.keyed_table import KeyedTable
from fundwatch.sources.schemas import COUNT, DATE, schema_of
from fundwatch.streaming.runner import start_table_stream

LOADS_SCHEMA = schema_of(
    load_date=DATE,
    load_hour=IntegerType(),
    row_count=COUNT,
    price_rows=COUNT,
    unusable_rows=COUNT,
    late_rows=COUNT,
)


def aggregate_hourly_loads(nav: DataFrame) -> DataFrame:
    """Count rows by load date and hour in a streaming or batch DataFrame.

    Among ``price_rows``, ``unusable_rows`` have a null fund id, date or NAV, and ``late_rows``
    are valid but arrived after the deadline for their evening report.
    """
    loaded_at = col("loaded_at")
    is_price = equals_exactly(col("series"), PRICE_SERIES)
    is_valid = isnotnull("fund_id") & isnotnull("nav_date") & isnotnull("nav")
    is_late = loaded_at > evening_deadline(col("nav_date"))
    group_columns = [
        loaded_at.cast("date").alias("load_date"),
        hour(loaded_at).alias("load_hour"),
    ]
    return nav.groupBy(*group_columns).agg(
        count("*").alias("row_count"),
        count_if(is_price).alias("price_rows"),
        count_if(is_price & ~is_valid).alias("unusable_rows"),
        count_if(is_price & is_valid & is_late).alias("late_rows"),
    )


def loads_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table that stores the output of ``aggregate_hourly_loads``."""
    return KeyedTable(spark, target, LOADS_SCHEMA, keys=["load_date", "load_hour"])


def maintain_loads(
    nav: DataFrame, target: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``loads_table``, including the current partial hour."""
    table = loads_table(nav.sparkSession, target)
    return start_table_stream(
        table, aggregate_hourly_loads(nav), table.upsert, checkpoint, "update", interval
    )
