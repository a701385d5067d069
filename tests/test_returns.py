"""Tests for month-end NAVs, twelve-month returns and ranking."""

from random import Random

import pyarrow as pa
import pytest

from fundwatch.operators import returns
from fundwatch.relational import rank_descending
from tests.support import collect_by_key, day, dec, get_physical_plan, price_table

HISTORY = {
    "2019-12-31": 90,
    "2022-01-31": 100,
    "2023-01-31": 110,
    "2022-04-29": 100,
    "2022-04-30": 101,
    "2022-06-30": 0,
    "2023-06-30": 1,
    "2022-09-30": 200,
    "2023-09-29": 150,
    "2023-09-30": 999,
    "2022-11-29": 5,
    "2022-11-30": None,
}


@pytest.fixture(scope="module")
def nav(spark):
    return price_table(
        spark, [(1, d, v) for d, v in HISTORY.items()] + [(2, "2023-01-05", 7)]
    )


def test_returns_skip_weekend_start_dates_and_roll_back_end_dates(nav):
    result_df = returns.twelve_month_returns(nav, fund_ids=[1])
    assert collect_by_key(
        result_df, "start_date", "end_date", "start_nav", "return_pct"
    ) == {
        day("2022-01-31"): (day("2023-01-31"), 100, pytest.approx(10)),
        day("2022-06-30"): (
            day("2023-06-30"),
            dec("0.00001"),
            pytest.approx(9_999_900),
        ),
        day("2022-09-30"): (day("2023-09-29"), 200, pytest.approx(-25)),
        day("2022-11-30"): (None, None, None),
        day("2023-01-31"): (None, 110, None),
        day("2023-06-30"): (None, 1, None),
    }


def test_month_end_navs_respects_min_year(nav):
    month_ends = collect_by_key(
        returns.month_end_navs(nav, min_year=2023), "nav_date", "fund_id"
    )
    assert month_ends == {
        day("2023-01-05"): 2,
        day("2023-01-31"): 1,
        day("2023-06-30"): 1,
    }


def test_rank_descending_matches_brute_force_ranking(spark):
    rng = Random(5)
    magnitudes = [rng.randrange(10 ** rng.randrange(28)) for _ in range(400)]
    values = [
        dec(magnitude * rng.choice([-1, 1])).scaleb(-4) for magnitude in magnitudes
    ] + [dec(0)] * 200
    groups = [rng.randrange(3) for _ in values]
    table = pa.table({"month": groups, "value": pa.array(values, pa.decimal128(28, 4))})

    ranked = rank_descending(spark.createDataFrame(table), "month", "value").collect()
    assert len(ranked) == len(values)
    for row in ranked:
        group_values = [
            value for group, value in zip(groups, values) if group == row.month
        ]
        assert (row.rank, row.group_size) == (
            1 + sum(v > row.value for v in group_values),
            len(group_values),
        )


def test_month_end_navs_preserves_extreme_prices_without_sort_aggregate(spark):
    max_price = "9999999999.99999999"
    last_prices = {1: f"-{max_price}", 2: max_price, 3: None, 4: "0", 5: "-0.00000001"}
    rows = [(fund, "2022-03-30", max_price) for fund in last_prices]
    rows += [
        (fund, "2022-03-31", price)
        for fund in last_prices
        for price in (None, last_prices[fund])
    ]
    result_df = returns.month_end_navs(
        price_table(spark, [*rows, (6, "2022-03-01", None)])
    )
    assert "SortAggregate" not in get_physical_plan(result_df)
    assert collect_by_key(result_df, "fund_id", "nav_date", "nav") == {
        6: (day("2022-03-01"), None),
        **{
            fund: (day("2022-03-31"), price and dec(price))
            for fund, price in last_prices.items()
        },
    }
