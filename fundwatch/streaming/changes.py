"""Incrementally update the table of day-over-day changes as price files arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    dayofmonth,
    explode,
    lit,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from fundwatch.functions.amounts import PRICE_TYPE
from fundwatch.functions.codes import id_to_code, code_to_id
from fundwatch.operators.monitoring import pairs_to_changes
from fundwatch.operators.prices import (
    FUND_DAY_KEYS,
    largest_per_day,
    expand_to_next_day,
    price_rows,
)
from fundwatch.relational import prepare_for_shuffle, union_all
from fundwatch.sources.folders import Scratch
from fundwatch.sources.keyed_table import KeyedTable
from fundwatch.sources.schemas import DATE, TEXT, schema_of
from fundwatch.streaming.runner import start_table_stream

CHANGE_KEYS = ["fund_code", "nav_date"]
CHANGES_SCHEMA = schema_of(
    fund_code=TEXT,
    nav_date=DATE,
    nav=PRICE_TYPE,
    prev_nav=PRICE_TYPE,
    change_label=TEXT,
)


def changes_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table that stores ``monitoring.nav_changes`` for all dates."""
    return KeyedTable(spark, target, CHANGES_SCHEMA, CHANGE_KEYS, date_key="nav_date")


def maintain_changes(
    nav: DataFrame, target: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``changes_table`` from a stream of NAV rows."""
    table = changes_table(nav.sparkSession, target)
    return start_table_stream(
        table, nav, partial(merge_prices, table), checkpoint, interval=interval
    )


def merge_prices(table: KeyedTable, nav: DataFrame) -> None:
    """Recompute and upsert the change for each incoming fund and date, and for the following day.

    Those two rows depend on three days of prices, which the table already stores. A batch therefore
    reads only the affected month partitions and never rereads earlier input files. Its own files
    are read once. A single shuffle into bounded-size partitions is reused to deduplicate prices,
    pair consecutive days and partition the output by month.
    """
    with Scratch(table.spark) as scratch:
        incoming_df = scratch.save_for_shuffle(
            price_rows(nav).select(*FUND_DAY_KEYS, "nav")
        )
        prices_df, num_partitions = prepare_for_shuffle(
            incoming_df, "fund_id", largest_per_day
        )
        stored_df = scratch.save_for_shuffle(_lookup_adjacent_prices(prices_df, table))
        table.upsert(
            _compute_affected_changes(prices_df, stored_df, num_partitions),
            arranged=True,
        )


def _lookup_adjacent_prices(prices_df: DataFrame, table: KeyedTable) -> DataFrame:
    nav_date = col("nav_date")
    keys_df = prices_df.select(
        id_to_code(col("fund_id")).alias("fund_code"),
        explode(array(date_sub(nav_date, 1), nav_date, date_add(nav_date, 1))).alias(
            "nav_date"
        ),
    )
    fund_id = code_to_id(col("fund_code")).alias("fund_id")
    return table.lookup(keys_df).select(fund_id, "nav_date", "nav")


def _compute_affected_changes(
    prices_df: DataFrame, stored_df: DataFrame, num_partitions: int
) -> DataFrame:
    nav_date = col("nav_date")
    bucketed_df = _assign_month_buckets(
        union_all([prices_df.withColumn("affected", lit(True)), stored_df])
    )
    pairs_df = (
        expand_to_next_day(
            bucketed_df.repartitionByRange(num_partitions, "month", "fund_id")
        )
        .filter(trunc(nav_date, "month") == col("month"))
        .groupBy("month", *FUND_DAY_KEYS)
        .agg(*[F.max(name).alias(name) for name in ("nav", "prev_nav", "affected")])
        .filter(col("affected") & col("nav").isNotNull())
    )
    return pairs_to_changes(pairs_df)


def _assign_month_buckets(df: DataFrame) -> DataFrame:
    """Add a ``month`` column, duplicating rows on a month's last day into the following month."""
    shifted_date = date_add("nav_date", "shift")
    return (
        df.withColumn("shift", explode(array(lit(0), lit(1))))
        .filter((col("shift") == 0) | (dayofmonth(shifted_date) == 1))
        .withColumn("month", trunc(shifted_date, "month"))
        .drop("shift")
    )
