from pathlib import PurePath

import pytest

from fundwatch.operators.ownership import stale_price_reach
from fundwatch.sources.folders import PARTS_PER_MERGE, AppendOnlyScratchTable, Scratch


def test_appends_are_compacted_without_losing_or_duplicating_rows(spark):
    with Scratch(spark) as scratch:
        table = AppendOnlyScratchTable(
            scratch, scratch.save(spark.range(1)), parts_per_merge=2
        )
        for n_rows in range(2, 10):
            appended_df = table.add(spark.range(n_rows - 1, n_rows, numPartitions=1))
            assert appended_df.collect() == [(n_rows - 1,)]
            assert sorted(row.id for row in table.read().collect()) == list(
                range(n_rows)
            )
            folders = {PurePath(file).parent for file in table.read().inputFiles()}
            assert len(folders) == n_rows.bit_count()


def test_rejects_one_part_per_merge(spark):
    with Scratch(spark) as scratch, pytest.raises(ValueError):
        AppendOnlyScratchTable(scratch, spark.range(1), parts_per_merge=1)


def test_stale_price_impact_handles_depth_exceeding_parts_per_merge(spark):
    # Each fund holds both its predecessor and successor, so the traversal cannot skip a level.
    last_fund = PARTS_PER_MERGE + 3
    rows = [
        (n, str(held), 1) for n in range(2, last_fund + 1) for held in (n - 1, n + 1)
    ]
    holdings = spark.createDataFrame(
        rows, "client_id bigint, fund_code string, qtdcotas int"
    )
    impact_df = stale_price_reach(
        spark.createDataFrame([("1",)], "fund_code string"), holdings
    )
    assert sorted(impact_df.collect()) == [
        (n, n - 1, 1) for n in range(2, last_fund + 1)
    ]
