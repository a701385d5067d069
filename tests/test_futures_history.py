"""Tests for futures position history with replayed, late, corrected and interrupted loads."""

import random
from datetime import date

import pytest

from fundwatch.plans.futures_history import (
    history_table,
    load_snapshots,
    positions_on,
    trading_days,
)
from fundwatch.queries.jobs import FUTURES_POSITION_HISTORY_SQL
from fundwatch.sources.keyed_table import KeyedTable
from tests.support import assert_matches_sql, collect_multiset, make_table, write_tables


def march_date(day: int | None) -> date | None:
    return day and date(2022, 3, day)


def snapshot_row(client_id, day, quantity) -> tuple:
    return client_id, None, "DOL", "J22", march_date(day), quantity


def load(spark, history_dir, rows) -> None:
    load_snapshots(
        make_table(spark, "futures", [snapshot_row(*row) for row in rows]),
        str(history_dir),
    )


def test_history_tracks_all_position_movement_types(spark, tmp_path):
    first_batch = [
        (1, 1, 5),
        (1, 2, 2),
        (1, 2, 3),
        (1, 2, None),
        (1, None, 99),
        (2, 2, 4),
        (2, 2, -4),
    ]
    second_batch = [
        (1, 4, 5),
        (1, 7, 8),
        (1, 8, 3),
        (1, 9, -3),
        (1, 10, -7),
        (None, 11, 1),
        (1, 14, -7),
    ]
    for batch in (first_batch, second_batch, [], second_batch, first_batch):
        load(spark, tmp_path, batch)

    table = history_table(spark, str(tmp_path))
    assert sorted(
        collect_multiset(table.read(), "valid_from", "valid_to", "quantity", "movement")
    ) == [
        (march_date(1), march_date(7), 5, "initial"),
        (march_date(7), march_date(8), 8, "increased"),
        (march_date(8), march_date(9), 3, "reduced"),
        (march_date(9), march_date(10), -3, "reversed"),
        (march_date(10), march_date(11), -7, "increased"),
        (march_date(14), None, -7, "opened"),
    ]
    assert table.written_by(2).isEmpty() and table.written_by(3).isEmpty()
    as_of_quantities = [
        list(collect_multiset(positions_on(table.read(), march_date(day)), "quantity"))
        for day in (6, 7, 13, 20)
    ]
    assert as_of_quantities == [[(5,)], [(8,)], [], [(-7,)]]


def test_late_and_corrected_loads_match_full_rebuild_from_latest_snapshots(
    spark, tmp_path
):
    rng, latest_snapshots = random.Random(1), {}
    batches = [[4, 5, 8, 9, 14], [15, 16], [7], [1, 2], [5, 10, 16], [1], [8, 9, 17]]
    for batch_index, days in enumerate(batches):
        for day in days:
            quantities = rng.choices([0, 1, 2, -1], [2, 5, 1, 1], k=60)
            latest_snapshots[day] = [
                (client_id, day, q) for client_id, q in enumerate(quantities) if q
            ]
        load(
            spark,
            tmp_path / "history",
            [row for day in days for row in latest_snapshots[day]],
        )

        reference_rows = [
            snapshot_row(*row) for rows in latest_snapshots.values() for row in rows
        ]
        history_df = history_table(spark, f"{tmp_path}/history").read()
        reference_dir = write_tables(
            tmp_path / f"truth{batch_index}", futures=reference_rows
        )
        assert_matches_sql(history_df, FUTURES_POSITION_HISTORY_SQL, reference_dir)


def test_interrupted_load_does_not_affect_history(spark, tmp_path):
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    load(spark, tmp_path, [(1, 1, 5)])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", raise_interrupted)
        load(spark, tmp_path, [(1, 2, 6)])
    load(spark, tmp_path, [(1, 3, 5)])

    table = history_table(spark, str(tmp_path))
    assert trading_days(table) == [march_date(1), march_date(3)]
    assert collect_multiset(table.read(), "valid_from", "valid_to") == {
        (march_date(1), None): 1
    }
