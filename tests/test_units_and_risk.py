"""Test fund flows, unit reconciliation and value at risk against hand-calculated results."""

from itertools import pairwise

import pytest

from fundwatch.operators.scenarios import value_at_risk
from fundwatch.operators.units import fund_flows, unit_reconciliation
from fundwatch.queries.standard import table
from tests.support import (
    collect_multiset,
    collect_by_key,
    day,
    dec,
    make_table,
    price_table,
)

MAX_PRICE = "9999999999.99999999"


def sizes(spark, rows):
    """Build a NAV table from ``(fund_id, date, price, units)`` tuples."""
    series = ("@VCOTA", "@QTCOTAS")
    nav_rows = [
        (f, name, nav_date, v)
        for f, nav_date, *values in rows
        for name, v in zip(series, values)
    ]
    return make_table(spark, "nav", nav_rows)


def holdings(spark, value_column: str, rows):
    columns = ("client_id", "fund_code", value_column)
    return make_table(spark, "holdings", [dict(zip(columns, row)) for row in rows])


def test_fund_flows_splits_asset_change_into_flows_and_gain(spark):
    rows = [
        (1, "2021-12-31", 10, 100),
        (1, "2022-01-10", 11, 150),
        (1, "2022-01-10", 9, 140),
        (1, "2022-01-15", 0, 999),
        (1, "2022-01-16", 12, -1),
        (1, "2022-01-17", 12, None),
        (1, "2022-01-31", 12, 120),
        (1, "2022-04-01", 6, 0),
        (2, "2022-01-31", 1, 1),
    ]
    assert collect_multiset(fund_flows(sizes(spark, rows))) == {
        (1, day("2022-01-01"), 1000, 550, 360, 250, 1440): 1,
        (1, day("2022-04-01"), 1440, 0, 720, -720, 0): 1,
    }


def test_fund_flows_keeps_full_precision_before_rounding_half_up(spark):
    history = {
        1: [("1.005", 1), (1, 1)],
        2: [("0.49999999", "0.01"), ("0.00000001", "499999.99999999")],
        3: [(MAX_PRICE, 0), (MAX_PRICE, MAX_PRICE)],
    }
    rows = [
        (f, f"2022-01-0{n}", *values)
        for f in history
        for n, values in enumerate(history[f], 1)
    ]
    flows_df = fund_flows(sizes(spark, rows))
    assert collect_by_key(
        flows_df, "fund_id", "opening_assets", "price_gain", "closing_assets"
    ) == {
        1: (dec("1.01"), dec("-0.01"), 1),
        2: (0, 0, 0),
        3: (0, 0, 10**20 - 200),
    }


def test_monthly_closing_assets_reconcile_and_carry_forward(spark, small_dir):
    monthly_flows = sorted(fund_flows(table(spark, small_dir, "nav")).collect())
    for _, _, opening, inflow, outflow, gain, closing in monthly_flows:
        assert abs(opening + inflow - outflow + gain - closing) <= dec("0.02")
    month_pairs = [(a, b) for a, b in pairwise(monthly_flows) if a.fund_id == b.fund_id]
    assert month_pairs and all(
        a.closing_assets == b.opening_assets for a, b in month_pairs
    )


def test_unit_reconciliation_compares_held_with_latest_issued_units(spark):
    issued = [
        (1, "2022-03-01", 1, 500),
        (1, "2022-03-11", 1, 10),
        (1, "2022-03-12", 1, 900),
    ]
    issued += [
        (2, "2022-02-11", 1, 4),
        (3, "2022-02-10", 1, 7),
        (4, "2022-03-11", 1, -1),
    ]
    positions = [
        (8, "1", 2),
        (8, "1", 2),
        (7, "1", 4),
        (9, "1", -2),
        (None, "1", "4.00000001"),
    ]
    positions += [(7, "2", 4), (8, "2", None), (7, "02", 1), (7, "3", 0), (7, None, 5)]
    result_df = unit_reconciliation(
        sizes(spark, issued), holdings(spark, "qtdcotas", positions), day("2022-03-11")
    )
    assert collect_by_key(
        result_df.drop("issued_date"), "fund_code", *result_df.columns[2:]
    ) == {
        "1": (10, dec("10.00000001"), 2, 7, 4, "over_held"),
        "2": (4, 4, 1, 7, 4, "covered"),
        "02": (None, 1, 1, 7, 1, "unknown"),
        "3": (None, 0, 0, None, None, "unknown"),
        "4": (-1, 0, 0, None, None, "over_held"),
    }


@pytest.mark.parametrize("as_of", ["2022-03-11", "2022-03-13"])
def test_value_at_risk_is_smallest_tail_loss(spark, as_of):
    # The 20 scenarios span Monday 02-14 to Friday 03-11, so two fall in the tail at 90% confidence.
    prices = [
        (1, "2020-01-01", 100),
        (1, "2022-02-12", 1),
        (1, "2022-02-13", 90),
        (1, "2022-02-20", 0),
        (1, "2022-03-11", 900, "2022-03-11 18:00"),
        (1, "2022-03-11", 72, "2022-03-12 09:00"),
        (1, "2022-03-12", 1),
        (2, "2022-03-10", 10),
        (2, "2022-03-11", 12),
        (3, "2019-01-01", 5),
    ]
    positions = [
        (1, "1", 600),
        (1, "1", 400),
        (1, "01", 7),
        (1, None, 1),
        (1, "1", None),
    ]
    positions += [
        (2, "1", 1000),
        (2, "2", 1000),
        (3, "2", -100),
        (4, "3", 50),
        (5, "9", 5),
    ]
    positions += [(6, "1", None), (None, "1", 1)]
    risk_df = value_at_risk(
        holdings(spark, "valorcorrigido", positions),
        price_table(spark, prices),
        day(as_of),
        1,
        90,
    )
    assert {
        row[0]: [round(float(value), 6) for value in row[1:]]
        for row in risk_df.collect()
    } == {
        1: [1000, 8, 100, 150],
        2: [2000, 0, 0, 50],
        3: [-100, 0, 0, 10],
        4: [50, 0, 0, 0],
        5: [0, 5, 0, 0],
    }


def test_value_at_risk_rejects_confidence_with_empty_tail(spark):
    empty_dfs = holdings(spark, "valorcorrigido", []), price_table(spark, [])
    with pytest.raises(ValueError, match="confidence"):
        value_at_risk(*empty_dfs, day("2022-03-11"), confidence_pct=100)
