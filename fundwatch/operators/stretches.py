"""Convert daily snapshots of futures positions into validity intervals (SCD Type 2).

An *interval* is a maximal run of consecutive trading days on which a position had the same
non-zero quantity. It spans from ``valid_from`` (inclusive) to the trading day ``valid_to``
(exclusive), which is null while the interval is open.
"""

from collections.abc import Collection
from datetime import date
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    greatest,
    inline,
    isnull,
    lag,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from fundwatch.functions.amounts import sum_amounts
from fundwatch.relational import union_all

POSITION_KEYS = ["client_id", "cd_commod", "cd_serie"]


def daily_quantities(futures: DataFrame) -> DataFrame:
    """Sum ``quantity`` per position and trading day ``dt_datmov``; 0 if all values are null.

    Rows with a null client or code are kept, because they still identify a trading day.
    """
    dated_rows = futures.filter("dt_datmov IS NOT NULL")
    return dated_rows.groupBy(*POSITION_KEYS, "dt_datmov").agg(
        sum_amounts("qt_posatu").alias("quantity")
    )


def is_affected_by_days(
    batch_days: Collection[date], existing_days: Collection[date]
) -> Column:
    """Match intervals that overlap or adjoin the range of ``batch_days`` and so may change."""
    reaches_batch = isnull("valid_to") | (col("valid_to") >= min(batch_days))
    last_batch_day = max(batch_days)
    next_day = min((day for day in existing_days if day > last_batch_day), default=None)
    return (
        reaches_batch & (col("valid_from") <= next_day) if next_day else reaches_batch
    )


def revise_intervals(
    existing: DataFrame,
    existing_days: Collection[date],
    quantities: DataFrame,
    batch_days: Collection[date],
) -> DataFrame:
    """Rebuild the ``existing`` intervals with ``quantities`` as a full snapshot of ``batch_days``.

    ``existing`` is the history of ``existing_days``, or the subset matching
    ``is_affected_by_days``. Batch days may follow the existing days, fill gaps or overwrite some.

    ``movement`` compares an interval with the previous trading day: ``initial`` if there is none,
    ``opened`` from zero, ``reversed`` in sign, or else ``increased`` or ``reduced`` in size.
    """
    batch_days = set(batch_days)
    calendar = sorted(batch_days.union(existing_days))
    next_trading_day = dict(zip(calendar, [*calendar[1:], None]))
    day_intervals = pa.table(
        [list(batch_days), [next_trading_day[day] for day in batch_days]],
        schema=pa.schema({"valid_from": pa.date32(), "valid_to": pa.date32()}),
    )
    open_positions = (
        quantities.dropna()
        .filter("quantity <> 0")
        .withColumnRenamed("dt_datmov", "valid_from")
    )
    incoming = open_positions.join(
        broadcast(existing.sparkSession.createDataFrame(day_intervals)), "valid_from"
    )

    unchanged_runs = (
        list(run)
        for in_batch, run in groupby(calendar, batch_days.__contains__)
        if not in_batch
    )
    retained = _clip_intervals(
        existing, [(run[0], next_trading_day[run[-1]]) for run in unchanged_runs]
    )
    return _merge_adjacent_intervals(
        union_all([retained, incoming]), calendar[0], min(batch_days)
    )


def _clip_intervals(
    intervals: DataFrame, periods: list[tuple[date, date | None]]
) -> DataFrame:
    """Return the intersections of ``intervals`` with ``periods``."""
    if not periods:
        return intervals.limit(0)
    period_structs = (
        struct(lit(start), lit(end).cast("date")) for start, end in periods
    )
    return (
        intervals.select("*", inline(array(*period_structs)).alias("start", "end"))
        .withColumn("valid_from", greatest("valid_from", "start"))
        .withColumn("valid_to", least("valid_to", "end"))
        .filter("valid_to IS NULL OR valid_from < valid_to")
        .select(*intervals.columns)
    )


def _merge_adjacent_intervals(
    intervals: DataFrame, first_day: date, first_batch_day: date
) -> DataFrame:
    """Merge adjacent intervals of equal quantity. A position has at most one per trading day."""
    position_window = Window.partitionBy(*POSITION_KEYS).orderBy("valid_from")
    start = col("valid_from")
    quantity = col("quantity")
    prev_quantity = col("before")
    is_adjacent = lag("valid_to").over(position_window) == start
    movement = (
        when(start < first_batch_day, col("movement"))
        .when(start == first_day, "initial")
        .when(prev_quantity == 0, "opened")
        .when((prev_quantity > 0) != (quantity > 0), "reversed")
        .when(F.abs(quantity) > F.abs(prev_quantity), "increased")
        .otherwise("reduced")
    )
    return (
        intervals.withColumn(
            "before",
            when(is_adjacent, lag(quantity).over(position_window)).otherwise(0),
        )
        .withColumn(
            "stretch", count_if(prev_quantity != quantity).over(position_window)
        )
        .groupBy(*POSITION_KEYS, "stretch")
        .agg(
            F.min(start).alias("valid_from"),
            max_by("valid_to", start).alias("valid_to"),
            F.max(quantity).alias("quantity"),
            min_by(movement, start).alias("movement"),
        )
        .drop("stretch")
    )
