"""Raise alerts as prices arrive, and retract them when later data clears the threshold breach."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fundwatch.functions.amounts import PRICE_TYPE
from fundwatch.functions.dates import is_weekday
from fundwatch.functions.moves import Percent, is_breach
from fundwatch.operators.directory import code_owners
from fundwatch.relational import union_all
from fundwatch.rules import ALERT_THRESHOLD_PCT
from fundwatch.sources.folders import materialize
from fundwatch.sources.keyed_table import KeyedTable
from fundwatch.sources.schemas import COUNT, DATE, TEXT, schema_of
from fundwatch.streaming.changes import CHANGE_KEYS, changes_table, merge_prices
from fundwatch.streaming.runner import start_table_stream

ALERTS_SCHEMA = schema_of(
    fund_code=TEXT,
    nav_date=DATE,
    nav=PRICE_TYPE,
    prev_nav=PRICE_TYPE,
    tax_id=TEXT,
    tax_id_count=COUNT,
)


def alerts_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of active alerts for all weekdays.

    Unlike the report's enriched tables, it has exactly one row per alert: ``tax_id_count`` is the
    number of tax ids matching the fund code, and ``tax_id`` is the smallest, if any.
    """
    return KeyedTable(
        spark, f"{target}/alerts", ALERTS_SCHEMA, CHANGE_KEYS, date_key="nav_date"
    )


def maintain_alerts(
    nav: DataFrame,
    registry: DataFrame,
    accounts: DataFrame,
    target: str,
    checkpoint: str,
    interval: str | None = None,
    threshold_pct: Percent = ALERT_THRESHOLD_PCT,
) -> StreamingQuery:
    """Start a query that updates ``alerts_table``. Reference tables are read once, at startup.

    The job maintains a changes table in ``target/changes`` and checks the rows each batch upserts.
    """
    alerts = alerts_table(nav.sparkSession, target)
    changes = changes_table(nav.sparkSession, f"{target}/changes")
    owners_df = materialize(code_owners(registry, accounts), "code-owners")
    breaches_threshold = is_breach(col("nav"), col("prev_nav"), threshold_pct)
    should_alert = is_weekday(col("nav_date")) & breaches_threshold

    def process_batch(batch_df: DataFrame) -> None:
        batch_id = alerts.next_batch()
        # A failure between the two writes leaves the changes table one batch ahead.
        if changes.next_batch() == batch_id:
            merge_prices(changes, batch_df)
        upserted_df = changes.written_by(batch_id)
        raised_df = upserted_df.filter(should_alert).join(
            owners_df, "fund_code", "left"
        )
        retracted_df = alerts.lookup(upserted_df.filter(~should_alert)).select(
            *CHANGE_KEYS
        )
        updates_df = union_all([raised_df.fillna({"tax_id_count": 0}), retracted_df])
        alerts.upsert(updates_df, remove_if=col("nav").isNull())

    return start_table_stream(alerts, nav, process_batch, checkpoint, interval=interval)
