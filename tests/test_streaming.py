"""Check streaming job output after each input batch, across restarts and batch replays."""

from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from fundwatch.operators.monitoring import nav_changes
from fundwatch.sources.catalog import Sources
from fundwatch.sources.keyed_table import KeyedTable
from fundwatch.sources.schemas import SCHEMAS
from fundwatch.streaming import (
    alerts,
    changes,
    latest,
    load_monitor,
    returns,
    shortfalls,
)
from fundwatch.streaming.runner import read_file_stream
from tests.support import (
    as_nav_rows,
    collect_multiset,
    collect_by_key,
    day,
    make_table,
    price_table,
    settings,
)

THURSDAY = day("2022-03-31")
FRIDAY = day("2022-04-01")
SATURDAY = day("2022-04-02")


@dataclass
class StreamHarness:
    """Write batches to an input directory and restart a streaming job for each one."""

    spark: SparkSession
    folder: Path

    @property
    def target(self) -> str:
        return f"{self.folder}/target"

    def deliver(self, job, rows, *static_dfs, table="nav"):
        input_dir = f"{self.folder}/inbox"
        if rows:
            batch_df = make_table(
                self.spark, table, as_nav_rows(rows) if table == "nav" else rows
            )
            batch_df.write.mode("append").parquet(input_dir)
        stream = read_file_stream(self.spark, input_dir, table)
        job(
            stream, *static_dfs, self.target, f"{self.folder}/checkpoint"
        ).awaitTermination()

    def deliver_and_crash(self, job, rows, *static_dfs):
        """Fail the job after its first upsert, before the batch is committed to the checkpoint."""
        original_upsert = KeyedTable.upsert

        def upsert_then_fail(*args, **kwargs):
            original_upsert(*args, **kwargs)
            raise OSError("stopped by the test")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                self.deliver(job, rows, *static_dfs)


@pytest.fixture
def feed(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamHarness(spark, tmp_path)


def test_streaming_changes_match_batch_regardless_of_arrival_order(
    spark, awkward_dir, tmp_path
):
    nav = Sources.in_folder(spark, awkward_dir).read("nav")
    nav.repartition(4).write.parquet(f"{tmp_path}/inbox")
    stream = read_file_stream(spark, f"{tmp_path}/inbox", "nav", files_per_batch=1)
    changes.maintain_changes(
        stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    ).awaitTermination()
    table = changes.changes_table(spark, f"{tmp_path}/out")
    assert table.next_batch() == 4
    assert collect_multiset(table.read()) == collect_multiset(
        nav_changes(nav, day("2023-01-01"), months=60)
    )


def test_late_price_upserts_only_affected_dates_exactly_once(spark, feed):
    table = changes.changes_table(spark, feed.target)
    feed.deliver(
        changes.maintain_changes, [(1, FRIDAY, 100), (1, SATURDAY, 125), (2, FRIDAY, 1)]
    )
    feed.deliver_and_crash(changes.maintain_changes, [(1, THURSDAY, 90)])
    files_before_replay = set(table.read().inputFiles())
    feed.deliver(changes.maintain_changes, [])
    assert set(table.read().inputFiles()) == files_before_replay
    upserted = collect_by_key(table.written_by(1), "nav_date", "change_label")
    assert upserted == {THURSDAY: "+0.0%", FRIDAY: "+10.0%"}
    assert table.read().count() == 4


def test_alerts_are_raised_updated_and_cleared(spark, feed):
    registry = make_table(
        spark, "fund_registry", [("B", "", 1), ("A", "", 1), ("A", "", 1)]
    )
    accounts = make_table(spark, "fund_accounts", [("A", 10), ("B", 19)])
    table = alerts.alerts_table(spark, feed.target)

    def collect_active_alerts():
        return collect_by_key(
            table.read(), "fund_code", "nav", "tax_id", "tax_id_count"
        )

    rows = [(fund, d, v) for fund in (1, 2) for d, v in ((THURSDAY, 100), (FRIDAY, 10))]
    feed.deliver(alerts.maintain_alerts, [*rows, (3, SATURDAY, 0)], registry, accounts)
    assert collect_active_alerts() == {"1": (10, "A", 2), "2": (10, None, 0)}

    corrections = [(1, FRIDAY, 100), (2, FRIDAY, 50)]
    feed.deliver_and_crash(alerts.maintain_alerts, corrections, registry, accounts)
    feed.deliver(alerts.maintain_alerts, [], registry, accounts)
    assert collect_active_alerts() == {"2": (50, None, 0)}


def test_funds_without_new_prices_become_stale_then_silent(spark, feed):
    def collect_snapshot():
        return collect_by_key(
            latest.latest_table(spark, feed.target).read(), "fund_code", "nav", "status"
        )

    feed.deliver(latest.maintain_latest, [(1, "2022-02-27", 1), (2, "2022-02-28", 2)])
    assert collect_snapshot() == {"1": (1, "fresh"), "2": (2, "fresh")}
    feed.deliver(
        latest.maintain_latest,
        [(3, THURSDAY, 3), (4, "2022-03-02", 4), (2, "2022-02-01", 99)],
    )
    assert collect_snapshot() == {
        "1": (1, "silent"),
        "2": (2, "stale"),
        "3": (3, "fresh"),
        "4": (4, "fresh"),
    }


def test_returns_are_recomputed_when_month_end_dates_change(spark, feed):
    def collect_returns():
        return collect_by_key(
            returns.returns_table(spark, feed.target).read(), "start_date", "return_pct"
        )

    feed.deliver(
        returns.maintain_returns, [(1, "2021-04-29", 100), (1, "2022-04-28", 150)]
    )
    assert collect_returns() == {day("2021-04-29"): 50, day("2022-04-28"): None}
    later_prices = [
        (1, "2021-04-30", 200),
        (1, "2022-04-29", 250),
        (1, "2022-04-30", 1),
    ]
    feed.deliver(returns.maintain_returns, later_prices)
    assert collect_returns() == {day("2021-04-30"): 25}


def test_replayed_batch_is_counted_once(spark, feed):
    on_time = (1, THURSDAY, 1, "2022-04-01 17:00")
    late = (1, THURSDAY, 1, "2022-04-01 17:00:01")
    feed.deliver_and_crash(load_monitor.maintain_loads, [on_time, late])
    feed.deliver(
        load_monitor.maintain_loads, [late, (None, THURSDAY, 1, "2022-04-01 17:59")]
    )
    table = load_monitor.loads_table(spark, feed.target)
    assert collect_multiset(table.read()) == {(FRIDAY, 17, 4, 4, 1, 2): 1}
    assert table.next_batch() == 2

    stream = read_file_stream(spark, f"{feed.folder}/inbox", "nav")
    with pytest.raises(ValueError, match="not built with the checkpoint"):
        load_monitor.maintain_loads(stream, feed.target, f"{feed.folder}/another")


def test_out_of_order_row_does_not_restore_cleared_shortfall(spark, feed):
    watchlist = make_table(spark, "watchlist", [(1,), (1,)])

    def process_batch(rows):
        feed.deliver(
            shortfalls.maintain_shortfalls, rows, watchlist, table="collateral"
        )
        shortfalls_df = shortfalls.shortfalls_table(spark, feed.target).read()
        return collect_by_key(shortfalls_df, "client_id", "shortfall", "watched")

    initial_rows = [(5, 1, 10, 30), (5, 2, None, 7), (5, None, 0, 1)]
    assert process_batch(initial_rows) == {1: (20, True), 2: (7, False)}
    assert process_batch([(9, 1, 30, 30), (6, 2, 1, 7)]) == {2: (6, False)}
    assert process_batch([(7, 1, 0, 99), (None, 2, 0, 99)]) == {2: (6, False)}


def test_rejects_empty_or_mismatched_checkpoint(spark, feed):
    other_feed = StreamHarness(spark, feed.folder / "other")
    for harness in (feed, other_feed):
        harness.deliver(changes.maintain_changes, [(1, FRIDAY, 1)])
    (feed.folder / "empty").mkdir()
    stream = read_file_stream(spark, f"{feed.folder}/inbox", "nav")
    for checkpoint in (feed.folder / "empty", other_feed.folder / "checkpoint"):
        with pytest.raises(ValueError, match="not built with the checkpoint"):
            changes.maintain_changes(stream, feed.target, str(checkpoint))


def test_rejects_checkpoint_more_than_one_batch_behind(spark, feed):
    feed.deliver(changes.maintain_changes, [(1, FRIDAY, 1)])
    table = changes.changes_table(spark, feed.target)
    for _ in range(2):
        table.upsert(table.read())
    with pytest.raises(StreamingQueryException, match="awaits batch 3"):
        feed.deliver(changes.maintain_changes, [(2, FRIDAY, 1)])


@pytest.mark.parametrize("column", SCHEMAS["nav"].names)
def test_job_fails_on_file_with_missing_column(spark, feed, column):
    job = latest.maintain_latest if column == "nav" else changes.maintain_changes
    renamed_df = price_table(spark, [(2, FRIDAY, 1)]).withColumnRenamed(column, "other")
    renamed_df.write.parquet(f"{feed.folder}/inbox")
    with pytest.raises(
        StreamingQueryException, match=f"nav.{column} is missing from part-"
    ):
        feed.deliver(job, [(1, FRIDAY, 1)])


def test_alert_batch_prunes_unaffected_month_partitions(spark, feed):
    reference_dfs = [
        make_table(spark, name, []) for name in ("fund_registry", "fund_accounts")
    ]
    feed.deliver(
        alerts.maintain_alerts, [(1, "2021-06-15", 0), (1, FRIDAY, 0)], *reference_dfs
    )
    june_files = {
        file: file.read_bytes()
        for file in Path(feed.target).rglob("month=202106/part-*")
    }
    assert len(june_files) == 2
    for file in june_files:
        # Corrupt the file so that any attempt to read it fails the batch.
        file.write_bytes(b"unreadable")
    feed.deliver(alerts.maintain_alerts, [(1, FRIDAY, 5)], *reference_dfs)
    for file, content in june_files.items():
        file.write_bytes(content)
    active_alerts_df = alerts.alerts_table(spark, feed.target).read()
    assert collect_multiset(active_alerts_df, "nav_date") == {(day("2021-06-15"),): 1}
