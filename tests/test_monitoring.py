"""Tests for the daily price check, using one fund per rule."""

from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fundwatch.clock import report_date, list_weekdays
from fundwatch.operators import monitoring, run_dates
from fundwatch.operators.prices import latest_prices
from fundwatch.relational import union_all
from tests.support import (
    as_nav_rows,
    collect_multiset,
    collect_by_key,
    day,
    dec,
    make_table,
    price_table,
)

AS_OF = day("2024-03-15")

PRICES = {
    1: {"03-14": 100, "03-15": 103},
    2: {"03-14": 100, "03-15": 97.05},
    3: {"03-14": 97, "03-15": 100},
    4: {"03-13": 50, "03-15": 100},
    5: {"03-14": 5, "03-15": 0},
    6: {"03-15": 0},
    7: {"03-14": -10, "03-15": -10},
    8: {"03-12": 10, "03-15": None},
    9: {"03-07": 10, "03-08": 20, "03-11": 20},
    10: {"02-14": 10, "02-15": 11},
    11: {"02-14": 10},
    12: {"03-14": 100.01, "03-15": 100},
    13: {"03-14": 99.75, "03-15": 100},
    14: {"03-16": 1},
}

IGNORED_ROWS = [
    (1, "@VCOTA", AS_OF, 101),
    (1, "@vcota", AS_OF, 500),
    (1, "@VCOTA ", AS_OF, 500),
    (1, "@VCOTA", None, 500),
    (None, "@VCOTA", AS_OF, 0),
    (14, None, AS_OF, 0),
]

random_prices = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.integers(0, 45).map(
            lambda days_ago: day("2024-04-03") - timedelta(days=days_ago)
        ),
        st.sampled_from([None, -1, 0, 97, 99, 100, 103, 110]),
    ),
    min_size=40,
    max_size=80,
)


@pytest.fixture(scope="module")
def nav(spark):
    rows = [
        (fund, f"2024-{d}", nav)
        for fund, prices in PRICES.items()
        for d, nav in prices.items()
    ]
    return make_table(spark, "nav", as_nav_rows(rows) + IGNORED_ROWS)


@pytest.fixture(scope="module")
def changes(nav):
    return monitoring.nav_changes(nav, AS_OF)


def test_latest_nav_returns_latest_change_per_fund(changes):
    assert collect_by_key(
        monitoring.latest_nav(changes), "fund_code", "nav_date", "change_label"
    ) == {
        "1": (AS_OF, "+2.9%"),
        "2": (AS_OF, "-3.0%"),
        "3": (AS_OF, "+3.0%"),
        "4": (AS_OF, "+0.0%"),
        "5": (AS_OF, "-100.0%"),
        "6": (AS_OF, "0.0%"),
        "7": (AS_OF, "+0.0%"),
        "8": (day("2024-03-12"), "+0.0%"),
        "9": (day("2024-03-11"), "+0.0%"),
        "10": (day("2024-02-15"), "+9.1%"),
        "12": (AS_OF, "-0.0%"),
        "13": (AS_OF, "+0.3%"),
    }


def test_alerts_measure_change_relative_to_current_price(changes):
    alerts = collect_by_key(monitoring.nav_alerts(changes, AS_OF), "fund_code", "nav")
    assert alerts == {"2": dec("97.05"), "3": 100, "5": 0, "6": 0, "7": -10}


def test_latest_breach_can_predate_latest_price(changes):
    breaches = collect_by_key(
        monitoring.latest_breach(changes), "fund_code", "nav_date"
    )
    assert breaches["9"] == day("2024-03-08")
    assert set(breaches) == {"2", "3", "5", "6", "7", "9", "10"}


@pytest.mark.parametrize(
    "fresh_dates, stale", [(2, {"9", "10"}), (3, {"10"}), (4, set())]
)
def test_staleness_is_relative_to_other_funds(nav, fresh_dates, stale):
    stale_df = monitoring.stale_funds(latest_prices(nav, AS_OF), fresh_dates)
    assert set(collect_by_key(stale_df, "fund_code", "nav_date")) == stale


def test_nav_changes_accepts_custom_series_and_lookback(nav):
    changes = monitoring.nav_changes(nav, day("2024-05-01"), months=2, series="@vcota")
    assert collect_by_key(changes, "fund_code", "nav") == {"1": 500}


def test_summary_includes_report_parameters(nav):
    stale_df = monitoring.stale_funds(latest_prices(nav, AS_OF))
    assert collect_multiset(monitoring.report_summary(stale_df, AS_OF, 2.5)) == {
        ("15/03/2024", 2.5, 2): 1
    }


def test_calendar_skips_weekends(spark):
    calendar = run_dates.reporting_calendar(spark, AS_OF, day("2024-03-19"))
    assert collect_by_key(calendar, "run_date", "as_of_label") == {
        day("2024-03-15"): "14/03/2024",
        day("2024-03-18"): "15/03/2024",
        day("2024-03-19"): "18/03/2024",
    }


@given(random_prices)
def test_higher_threshold_returns_subset_of_breaches(spark, rows):
    changes = monitoring.nav_changes(price_table(spark, rows), day("2024-04-01"))
    at_0_pct, at_3_pct, at_10_pct = (
        collect_multiset(monitoring.nav_breaches(changes, pct)) for pct in (0, 3, 10)
    )
    assert collect_multiset(changes) == at_0_pct >= at_3_pct >= at_10_pct


@given(random_prices)
def test_latest_prices_are_independent_of_order_duplicates_and_partitioning(
    spark, rows
):
    as_of = day("2024-04-01")
    expected_df = monitoring.latest_nav(
        monitoring.nav_changes(price_table(spark, rows), as_of)
    )
    shuffled_df = price_table(spark, rows[::-1] * 2).repartition(5)
    snapshot = collect_by_key(
        latest_prices(shuffled_df, as_of), "fund_code", "nav_date", "nav"
    )
    assert snapshot == collect_by_key(expected_df, "fund_code", "nav_date", "nav")


def test_backfills_match_daily_runs(spark):
    # Fund n was last priced on day n of the period, which spans the end of a short month.
    start, end = day("2023-03-28"), day("2023-04-04")
    rows = [
        (
            fund,
            day("2023-02-24") + timedelta(days=fund - lag_days),
            100 + fund % 2 * lag_days * 5,
        )
        for fund in range(40)
        for lag_days in (0, 1, 9)
    ]
    nav = price_table(spark, rows)
    report_dates = [report_date(run_date) for run_date in list_weekdays(start, end)]

    alerts_df = union_all(
        monitoring.nav_alerts(monitoring.nav_changes(nav, d), d) for d in report_dates
    )
    assert (
        collect_multiset(run_dates.alert_backfill(nav, start, end).drop("run_date"))
        == collect_multiset(alerts_df)
        != {}
    )
    stale_df = union_all(
        monitoring.stale_funds(latest_prices(nav, d)) for d in report_dates
    )
    assert collect_multiset(
        run_dates.stale_backfill(nav, start, end), "fund_code", "nav_date"
    ) == collect_multiset(stale_df)
