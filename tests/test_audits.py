"""Tests for price history audits, using hand-computed expected results."""

from fundwatch.operators import quality, run_dates
from tests.support import collect_multiset, collect_by_key, day, price_table


def march_date(day_of_month: int):
    """Return a date in March 2022. Mondays fall on the 7th, 14th, 21st and 28th."""
    return day(f"2022-03-{day_of_month:02d}")


def single_fund_prices(spark, prices: dict):
    return price_table(
        spark,
        [(1, march_date(day_of_month), nav) for day_of_month, nav in prices.items()],
    )


def test_weekend_is_not_a_gap_but_causes_missed_move(spark):
    nav_df = single_fund_prices(
        spark, {4: 100, 7: 110, 8: None, 9: 111, 12: 111, 16: 0}
    )
    assert collect_by_key(
        quality.nav_gaps(nav_df), "last_before", "missing_weekdays"
    ) == {
        march_date(7): 1,
        march_date(9): 2,
        march_date(12): 2,
    }
    assert collect_by_key(quality.missed_moves(nav_df), "nav_date", "gap_days") == {
        march_date(7): 3
    }


def test_frozen_nav_streak_spans_gaps_and_ends_on_price_change(spark):
    nav_df = single_fund_prices(
        spark, {1: 5, 2: 5, 3: 5, 9: 5, 10: 5, 11: 6, 14: 5, 15: 5, 16: 5, 17: 5}
    )
    assert collect_multiset(quality.frozen_navs(nav_df)) == {
        (1, march_date(1), march_date(10), 5, 5): 1
    }


def test_spike_requires_reversion_to_within_one_percent(spark):
    nav_df = single_fund_prices(
        spark, {1: 100, 2: 1000, 8: 100.99, 9: 100, 10: 0, 11: 101}
    )
    assert collect_by_key(quality.nav_spikes(nav_df), "nav_date", "nav") == {
        march_date(2): 1000
    }


def test_restatements_break_timestamp_ties_by_highest_nav(spark):
    loads = [(10, "10:00"), (11, "10:00"), (12, "11:00"), (9, "12:00"), (10, "12:00")]
    rows = [(1, march_date(1), nav, f"2022-03-02 {time}") for nav, time in loads]
    restatements_df = quality.nav_restatements(
        price_table(spark, rows + [(2, march_date(1), 5)] * 2)
    )
    assert collect_multiset(restatements_df) == {
        (1, march_date(1), 4, 11, 10, 12, True): 1
    }


def test_each_run_uses_only_data_loaded_by_its_cutoff(spark):
    at_cutoff = "2022-03-14 17:00"
    after_cutoff = "2022-03-14 17:00:00.000001"
    rows = [(fund_id, march_date(11), 50, at_cutoff) for fund_id in (1, 2, 3)]
    rows += [(1, march_date(10), 100, at_cutoff), (2, march_date(10), 100, at_cutoff)]
    rows += [
        (2, march_date(11), 99, after_cutoff),
        (3, march_date(10), 100, after_cutoff),
    ]
    rows += [(4, march_date(11), 0, after_cutoff)]
    alerts_df = run_dates.alerts_as_known(
        price_table(spark, rows), march_date(14), march_date(14)
    )
    assert collect_by_key(
        alerts_df, "fund_id", "known_nav", "final_nav", "outcome"
    ) == {
        1: (50, 50, "confirmed"),
        2: (50, 99, "withdrawn"),
        3: (50, 50, "missed"),
        4: (None, 0, "missed"),
    }
