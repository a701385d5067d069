"""Futures position history (SCD Type 2), loaded incrementally from daily snapshots.

Each batch has a sidecar file listing all trading days loaded so far. It is written first and takes
effect only when its batch commits, so an interrupted load changes neither the table nor the list.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, isnull, struct

from fundwatch.functions.amounts import TOTAL_TYPE
from fundwatch.operators.stretches import (
    POSITION_KEYS,
    daily_quantities,
    revise_intervals,
    is_affected_by_days,
)
from fundwatch.sources.folders import Scratch, read_text_file, write_text_file
from fundwatch.sources.keyed_table import KeyedTable
from fundwatch.sources.schemas import DATE, ID, TEXT, schema_of

HISTORY_KEYS = [*POSITION_KEYS, "valid_from"]
HISTORY_SCHEMA = schema_of(
    client_id=ID,
    cd_commod=TEXT,
    cd_serie=TEXT,
    valid_from=DATE,
    valid_to=DATE,
    quantity=TOTAL_TYPE,
    movement=TEXT,
)


def history_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the history table in ``folder``, partitioned by the month of ``valid_from``."""
    return KeyedTable(
        spark, folder, HISTORY_SCHEMA, HISTORY_KEYS, date_key="valid_from"
    )


def trading_days(table: KeyedTable) -> list[date]:
    """Return the trading days loaded into the history table, in ascending order."""
    if (batch_id := table.next_batch()) == 0:
        return []
    calendar_text = read_text_file(table.spark, _trading_days_path(table, batch_id - 1))
    if calendar_text is None:
        raise FileNotFoundError(
            f"{table.path} is no position history: it lists no trading days"
        )
    return [date.fromisoformat(day) for day in calendar_text.split()]


def load_snapshots(futures: DataFrame, folder: str) -> None:
    """Merge a batch of full daily snapshots into the history table.

    A position missing from a snapshot is treated as zero on that day. Previously loaded days are
    replaced, so replayed, corrected and late-arriving batches are safe: the result always matches
    a full load of each day's latest snapshot. Only changed intervals are written.
    """
    spark = futures.sparkSession
    table = history_table(spark, folder)
    loaded_days = trading_days(table)
    with Scratch(spark) as scratch:
        quantities = scratch.save(daily_quantities(futures))
        batch_days = quantities.agg(collect_set("dt_datmov")).first()[0]
        if not batch_days:
            return
        existing = table.read().filter(is_affected_by_days(batch_days, loaded_days))
        revised = revise_intervals(existing, loaded_days, quantities, batch_days)
        calendar_text = "\n".join(map(str, sorted({*loaded_days, *batch_days})))
        write_text_file(
            spark, _trading_days_path(table, table.next_batch()), calendar_text
        )
        table.upsert(_diff_intervals(existing, revised), remove_if=isnull("quantity"))


def positions_on(history: DataFrame, as_of: date) -> DataFrame:
    """Return the intervals valid on ``as_of``; non-trading days use the previous trading day's."""
    not_expired = isnull("valid_to") | (col("valid_to") > as_of)
    return history.filter((col("valid_from") <= as_of) & not_expired)


def _diff_intervals(existing: DataFrame, revised: DataFrame) -> DataFrame:
    """Return inserted and updated intervals, plus key-only tombstones for deleted ones."""
    values = struct("valid_to", "quantity", "movement")
    old = existing.select(*HISTORY_KEYS, values.alias("old"))
    new = revised.select(*HISTORY_KEYS, values.alias("new"))
    changed = old.join(new, HISTORY_KEYS, "full").filter("old IS DISTINCT FROM new")
    return changed.select(*HISTORY_KEYS, "new.*")


def _trading_days_path(table: KeyedTable, batch_id: int) -> str:
    return f"{table.path}/trading-days/{batch_id}"
