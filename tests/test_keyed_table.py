"""Tests for KeyedTable key-value semantics, including recovery from failed writes."""

import re
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col

from fundwatch.sources.keyed_table import KeyedTable
from fundwatch.sources.schemas import SCHEMAS, schema_of
from tests.support import collect_multiset, day, price_table

SCHEMA = schema_of(
    **{n: SCHEMAS["nav"][n].dataType for n in ("fund_id", "nav_date", "nav")}
)
JANUARY = day("2022-01-31")
MARCH = day("2022-03-01")


@pytest.fixture(params=[None, "nav_date"])
def table(spark, tmp_path, request):
    keys = ["fund_id", "nav_date"]
    return KeyedTable(
        spark, str(tmp_path), SCHEMA, keys, date_key=request.param, fold_every=2
    )


def batch_folders(paths) -> set[str]:
    return {re.search(r"batches-(\d+-\d+)", path)[1] for path in paths}


def test_upserts_and_deletes_persist_across_merges_and_compaction(spark, table):
    rng, expected = Random(2), {}
    assert collect_multiset(table.read()) == {}
    for batch_id in range(6):
        keys = rng.sample(
            [(fund, d) for fund in range(4) for d in (JANUARY, MARCH)], k=5
        )
        batch = {key: rng.choice([None, batch_id, batch_id]) for key in keys}
        assert table.next_batch() == batch_id
        batch_df = price_table(spark, [(*key, value) for key, value in batch.items()])
        table.upsert(batch_df, remove_if=col("nav").isNull())
        expected |= batch
        assert collect_multiset(table.read()) == {
            (*k, v): 1 for k, v in expected.items() if v is not None
        }
    assert collect_multiset(table.written_by(5)) == {
        (*k, v): 1 for k, v in batch.items() if v is not None
    }

    assert batch_folders(table.read().inputFiles()) == {"0-0", "1-4", "5-5"}
    assert batch_folders(table.superseded_folders()) == {
        "1-1",
        "2-2",
        "1-2",
        "3-3",
        "4-4",
    }
    before_df = table.read()
    table.compact()
    assert batch_folders(table.read().inputFiles()) == {"0-5"}
    assert (collect_multiset(table.read()), table.next_batch()) == (
        collect_multiset(before_df),
        6,
    )


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, table):
    table.upsert(price_table(spark, [(1, JANUARY, 1), (2, JANUARY, 1)]))
    update_df = price_table(spark, [(1, JANUARY, 2)])
    # Simulate a writer that crashed after writing its data files but before the _SUCCESS marker.
    update_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{table.path}/batches-1-1")
    before_df = table.read()
    assert table.next_batch() == 1
    table.upsert(update_df)
    assert collect_multiset(before_df, "fund_id", "nav") == {(1, 1): 1, (2, 1): 1}
    assert collect_multiset(table.read(), "fund_id", "nav") == {(1, 2): 1, (2, 1): 1}


def test_read_fails_on_missing_batch(spark, table):
    price_table(spark, [(1, JANUARY, 1)]).write.parquet(f"{table.path}/batches-3-3")
    with pytest.raises(FileNotFoundError, match="batch 2"):
        table.read()


def test_lookup_prunes_month_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["fund_id", "nav_date"], date_key="nav_date"
    )
    table.upsert(price_table(spark, [(1, JANUARY, 1), (1, MARCH, 3), (2, MARCH, 4)]))
    (january_file,) = Path(table.path).glob("*/month=202201/part-*")
    # Corrupt the January partition so that any attempt to read it fails.
    january_file.write_bytes(b"not parquet")
    result_df = table.lookup(price_table(spark, [(1, MARCH), (1, MARCH), (9, MARCH)]))
    assert collect_multiset(result_df) == {(1, MARCH, 3): 1}
