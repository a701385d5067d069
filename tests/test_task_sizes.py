"""Full-history jobs scale by adding tasks while keeping the rows per task bounded."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id

from fundwatch import relational
from fundwatch.operators.monitoring import nav_changes
from fundwatch.operators.quality import frozen_navs
from fundwatch.plans.nav_store import merge_load, nav_store
from fundwatch.sources import folders, keyed_table
from fundwatch.streaming.alerts import alerts_table, maintain_alerts
from fundwatch.streaming.changes import changes_table, merge_prices
from fundwatch.streaming.runner import read_file_stream
from tests.support import (
    collect_multiset,
    make_table,
    get_physical_plan,
    price_table,
    settings,
)

FUNDS = range(60)
DAYS = [date(2022, 1, 14) + timedelta(days) for days in range(36)]
ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    monkeypatch.setattr(relational, "CROWDED_ROWS", ROWS_PER_TASK, raising=False)


@pytest.fixture
def nav(spark):
    """Prices that rise by 1 every six days, plus duplicate keys with equal or lower prices.

    Fund 0 has many duplicates, which skews the data, and fund 1 has a few.
    """
    rows = [
        (fund, day, 10 + day_index // 6 - price_offset)
        for fund in FUNDS
        for day_index, day in enumerate(DAYS)
        for price_offset in {0: range(20), 1: (1, 0, 0)}.get(fund, [0])
    ]
    return price_table(spark, rows)


def max_file_row_count(directory: Path) -> int:
    return max(pq.read_metadata(file).num_rows for file in directory.rglob("part-*"))


def test_frozen_navs_limits_rows_per_task(nav):
    runs_df = frozen_navs(nav)
    expected = [
        (f, DAYS[6 * n], DAYS[6 * n + 5], 6, 10 + n) for f in FUNDS for n in range(6)
    ]
    assert collect_multiset(runs_df) == dict.fromkeys(expected, 1)
    partition_counts = (
        runs_df.groupBy(spark_partition_id()).sum("price_count").collect()
    )
    assert max(price_count for _, price_count in partition_counts) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("min_prices", [1, 2, 3])
def test_frozen_navs_filters_by_min_run_length(spark, min_prices):
    nav = price_table(
        spark, [(1, day, price) for day, price in zip(DAYS, [7, 7, 8, 7, 7, 7, 9])]
    )
    bounds = [(0, 1, 7), (2, 2, 8), (3, 5, 7), (6, 6, 9)]
    runs = [
        (1, DAYS[first], DAYS[last], last - first + 1, price)
        for first, last, price in bounds
    ]
    assert collect_multiset(frozen_navs(nav, min_prices)) == {
        run: 1 for run in runs if run[3] >= min_prices
    }


def test_merge_prices_shuffles_initial_load_once(spark, nav, tmp_path, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    table = changes_table(spark, str(tmp_path))
    merge_prices(table, nav.filter("fund_id > 0 AND nav_date <> DATE '2022-01-31'"))
    assert "".join(plans).count("Exchange") == 1
    merge_prices(table, nav.filter("fund_id = 0 OR nav_date = DATE '2022-01-31'"))
    assert collect_multiset(table.read()) == collect_multiset(
        nav_changes(nav, DAYS[-1], months=2)
    )


@pytest.mark.parametrize(
    "max_keys, join", [(4, "ShuffledHashJoin"), (5, "BroadcastHashJoin")]
)
def test_lookup_broadcasts_only_within_key_limit(
    spark, tmp_path, monkeypatch, max_keys, join
):
    def make_prices(*rows):
        prices_df = price_table(spark, [(fund, DAYS[0], price) for fund, price in rows])
        return prices_df.select("fund_id", "nav_date", "nav")

    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_KEYS", max_keys, raising=False)
    keys = ["fund_id", "nav_date"]
    table = keyed_table.KeyedTable(
        spark, str(tmp_path), make_prices().schema, keys, "nav_date"
    )
    table.upsert(make_prices((1, 1), (2, 1), (3, 1), (4, 1)))
    table.upsert(make_prices((2, 2), (3, None)), remove_if=col("nav").isNull())
    result_df = table.lookup(make_prices(*[(fund, 0) for fund in (1, 2, 2, 3, 5)]))
    assert join in get_physical_plan(result_df)
    assert collect_multiset(result_df, "fund_id", "nav") == {(1, 1): 1, (2, 2): 1}


def test_merge_load_limits_rows_per_task(spark, nav, tmp_path):
    merge_load(nav.withColumn("nav", col("nav") - 1), str(tmp_path))
    merge_load(nav, str(tmp_path))
    stored = collect_multiset(
        nav_store(spark, str(tmp_path)).read(), "fund_id", "nav_date", "nav"
    )
    assert stored == {
        (f, day, 10 + n // 6): 1 for f in FUNDS for n, day in enumerate(DAYS)
    }
    assert max_file_row_count(tmp_path) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("into", ["changes", "store"])
def test_merge_limits_shuffle_input_partition_size(
    spark, nav, tmp_path, monkeypatch, into
):
    partition_sizes = []
    original_repartition = type(nav).repartitionByRange

    def record_sizes_and_repartition(df, *args):
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_repartition(df, *args)

    monkeypatch.setattr(type(nav), "repartitionByRange", record_sizes_and_repartition)
    monkeypatch.setattr(folders, "ROWS_PER_FILE", ROWS_PER_TASK // 2, raising=False)
    table = (changes_table if into == "changes" else nav_store)(spark, str(tmp_path))
    # The row limit allows two files per task, while the byte limit alone would put the whole
    # batch in one task.
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8m"}):
        for batch_df in (nav.withColumn("nav", col("nav") - 1), nav):
            if into == "changes":
                merge_prices(table, batch_df.coalesce(1))
            else:
                merge_load(batch_df.coalesce(1), table.path)
    assert max(partition_sizes) <= 2 * ROWS_PER_TASK
    prices = collect_multiset(table.read(), "nav_date", "nav")
    assert prices == {(day, 10 + n // 6): len(FUNDS) for n, day in enumerate(DAYS)}


def test_alert_backfill_limits_rows_per_task(spark, nav, tmp_path):
    nav.write.parquet(f"{tmp_path}/inbox")
    stream = read_file_stream(spark, f"{tmp_path}/inbox", "nav")
    reference_dfs = [
        make_table(spark, name, []) for name in ("fund_registry", "fund_accounts")
    ]
    target = tmp_path / "target"
    maintain_alerts(
        stream, *reference_dfs, str(target), f"{tmp_path}/checkpoint"
    ).awaitTermination()
    active_alerts = collect_multiset(
        alerts_table(spark, str(target)).read(), "fund_code", "nav_date"
    )
    assert active_alerts == {
        (str(fund), day): 1 for fund in FUNDS for day in DAYS[6:30:6]
    }
    assert max_file_row_count(target) <= 2 * ROWS_PER_TASK
