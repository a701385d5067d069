"""Test the built-in queries against hand-calculated boundary cases."""

from datetime import timedelta
from statistics import stdev

import pytest

from fundwatch.queries import books, directory, holdings, performance, quality
from fundwatch.queries.standard import AS_OF
from tests.support import (
    as_nav_rows,
    collect_multiset,
    collect_by_key,
    day,
    write_tables,
)


def to_row_dicts(columns: str, *rows) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def days_after_as_of(days: int):
    return AS_OF + timedelta(days=days)


def daily_price_rows(fund_id: int, prices) -> list[tuple]:
    """Build NAV rows for consecutive days ending on the as-of date."""
    return as_nav_rows(
        (fund_id, days_after_as_of(n), nav)
        for n, nav in enumerate(prices, 1 - len(prices))
    )


def compound_returns(returns) -> list[float]:
    prices = [1000.0]
    for daily_return in returns:
        prices.append(round(prices[-1] * (1 + daily_return), 8))
    return prices


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def test_exposure_sums_duplicates_but_uses_only_current_collateral(run):
    result_df = run(
        books.client_exposure,
        watchlist=[(1,), (1,), (2,)],
        equity=to_row_dicts("client_id qtde_tot", (1, 10), (1, 10), (1, None), (3, 99)),
        entitlements=to_row_dicts("client_id val_prov", (1, -2)),
        futures=to_row_dicts("client_id vl_ajupos", (1, 3)),
        holdings=to_row_dicts("client_id valorcorrigido", (1, 4)),
        lent=to_row_dicts("client_id val_liq", (1, 5), (1, 1)),
        borrowed=to_row_dicts("client_id val_liq", (1, 7)),
        collateral=[(1, 1, 0, 999), (2, 1, 0, 8)],
        collateral_items=to_row_dicts(
            "client_id dataposicao valor",
            (1, AS_OF, 9),
            (1, AS_OF, 9),
            (1, days_after_as_of(-1), 999),
        ),
    )
    assert collect_by_key(result_df, *result_df.columns) == {
        1: (14, 20, -2, 3, 4, 6, 7, 8, 9),
        2: (0,) * 9,
    }


def test_settlement_separates_long_and_short_and_computes_running_total(run):
    rows = [
        (1, days_after_as_of(-1), 5, 10),
        (1, days_after_as_of(-1), -3, -4),
        (1, days_after_as_of(-1), 5, 10),
        (1, AS_OF),
    ]
    rows += [(1, days_after_as_of(3), 0, -1), (1, None, 9, 9), (None, AS_OF, 9, 9)]
    futures = to_row_dicts("client_id dt_datmov qt_posatu vl_ajupos", *rows)
    result_df = run(books.futures_settlement, futures=futures)
    assert collect_by_key(result_df, *result_df.columns[1:]) == {
        days_after_as_of(-1): (10, 3, 16, 16),
        AS_OF: (0, 0, 0, 16),
        days_after_as_of(3): (0, 0, -1, 15),
    }


def test_maturity_bucket_boundaries(run):
    values = {-1: 1, 0: 2, 30: 4, 31: 8, 365: 16, 366: 32}
    rows = [
        (1, AS_OF, "bond", days_after_as_of(days), value)
        for days, value in values.items()
    ]
    rows += [
        rows[0],
        (2, AS_OF, "bond", AS_OF, 64),
        (2, AS_OF),
        (1, days_after_as_of(-1), "old", AS_OF, 9),
    ]
    items = to_row_dicts("client_id dataposicao tipo datavencimento valor", *rows)
    assert set(
        collect_multiset(run(books.collateral_maturity_ladder, collateral_items=items))
    ) == {
        ("bond", "expired", 1, 1, 1),
        ("bond", "month", 3, 2, 70),
        ("bond", "year", 2, 1, 24),
        ("bond", "later", 1, 1, 32),
        ("unknown", "undated", 1, 1, 0),
    }


def test_entitlement_due_soon_window_includes_same_day_next_month(run):
    amounts_by_date = {
        "2022-03-10": 1,
        "2022-03-11": 2,
        "2022-04-11": 4,
        "2022-04-12": -8,
        None: 16,
    }
    rows = [(1, "A", date, value) for date, value in amounts_by_date.items()]
    rows += [(None, "a", "2022-03-10", None), (1, None, AS_OF, 99)]
    entitlements = to_row_dicts("client_id cod_isin data_deb_subs val_prov", *rows)
    result_df = run(books.entitlement_schedule, entitlements=entitlements)
    assert collect_by_key(result_df, *result_df.columns) == {
        "A": (1, 1, 6, -8, 16, AS_OF),
        "a": (0,) * 5 + (None,),
    }


def test_revaluation_tolerance_of_one_is_inclusive(run):
    rows = [
        (1, "7", 5, 13),
        (1, "7", 5, 13),
        (2, "7", 10, "26.00000001"),
        (3, "07", 10, 25),
    ]
    positions = to_row_dicts(
        "client_id fund_code qtdcotas valorcorrigido", *rows, (4, "8", 10, 25)
    )
    nav = daily_price_rows(7, [9, 2.5]) + as_nav_rows([(8, "2022-02-10", 2.5)])
    result_df = run(holdings.holdings_revaluation, holdings=positions, nav=nav)
    assert collect_by_key(result_df, "client_id", "market_value", "status") == {
        1: (25, "agrees"),
        2: (25, "differs"),
        3: (None, "unpriced"),
        4: (None, "unpriced"),
    }


def test_client_impact_includes_only_holders_of_funds_with_alerts(run):
    rows = [
        (1, "7", 5),
        (1, "7", 5),
        (2, "7", None),
        (3, "8", 5),
        (4, "7 ", 5),
        (5, "9", 2),
    ]
    result_df = run(
        holdings.alert_client_impact,
        nav=daily_price_rows(7, [97, 100])
        + daily_price_rows(8, [100, 103])
        + daily_price_rows(9, [4, 0]),
        holdings=to_row_dicts("client_id fund_code qtdcotas", *rows),
        watchlist=[(1,), (1,)],
    )
    assert collect_by_key(
        result_df, "client_id", "units", "value_change", "watched"
    ) == {
        1: (10, 30, True),
        2: (0, 0, False),
        5: (2, -8, False),
    }


def test_fund_code_reconciliation_assigns_each_status(run):
    accounts = [
        ("A", 10),
        ("B", 20),
        ("C", 30),
        ("D", 31),
        ("E", 40),
        ("H", 50),
        ("A", 9),
    ]
    prices = [(fund, "2022-02-11", 1) for fund in (1, 2, 3, 5)] + [(4, "2022-02-10", 1)]
    result_df = run(
        directory.fund_code_reconciliation,
        nav=as_nav_rows(prices),
        fund_registry=[*((tax_id, "", 1) for tax_id in "ABBCDE"), ("H", "", 0, 2)],
        fund_accounts=accounts,
    )
    assert collect_by_key(
        result_df, "fund_code", "tax_id_count", "entry_count", "status"
    ) == {
        "1": (1, 1, "matched"),
        "2": (1, 2, "repeated"),
        "3": (2, 2, "ambiguous"),
        "4": (1, 1, "unpriced"),
        "5": (0, 0, "unmapped"),
    }


def test_risk_profile_skips_non_positive_prices(run):
    nav = daily_price_rows(1, [100, 200, 0, 50, 150]) + daily_price_rows(2, [4, 5])
    result_df = run(performance.fund_risk_profile, nav=nav)
    assert collect_by_key(result_df, *result_df.columns) == {
        1: (
            4,
            days_after_as_of(-4),
            AS_OF,
            50,
            pytest.approx(stdev([100, -75, 200])),
            75,
        ),
        2: (2, days_after_as_of(-1), AS_OF, 25, None, 0),
    }


def test_beta_requires_thirty_returns(run):
    market_returns = [0.01, -0.02, 0.005] * 10
    nav = daily_price_rows(1, compound_returns(1.5 * r + 0.001 for r in market_returns))
    nav += daily_price_rows(
        2, compound_returns(0.5 * r - 0.001 for r in market_returns)
    )
    nav += daily_price_rows(3, compound_returns(market_returns[1:]))
    assert collect_by_key(
        run(performance.fund_market_beta, nav=nav), "fund_id", "alpha", "beta"
    ) == {
        1: pytest.approx((0.001, 1.5)),
        2: pytest.approx((-0.001, 0.5)),
    }


def test_threshold_sweep_counts_change_equal_to_threshold(run):
    result_df = run(
        quality.threshold_sweep,
        nav=daily_price_rows(1, [97, 100, 99, 100]) + daily_price_rows(2, [95.01, 100]),
    )
    assert set(collect_multiset(result_df, "month_start")) == {(day("2022-03-01"),)}
    assert collect_by_key(result_df, "threshold_pct", "breach_count", "fund_count") == {
        0: (6, 2),
        1: (4, 2),
        2: (2, 2),
        3: (2, 2),
        5: (0, 0),
        10: (0, 0),
    }


def test_volatility_alert_requires_twenty_prior_returns_and_five_sigma_move(run):
    baseline = [0.01, -0.01] * 10
    returns = {
        1: [*baseline, 0.052],
        2: [*baseline, 0.051],
        3: [*baseline[1:], 0.5],
        4: [0] * 20 + [0.5],
    }
    nav = [
        row
        for fund in returns
        for row in daily_price_rows(fund, compound_returns(returns[fund]))
    ]
    result_df = run(quality.volatility_alerts, nav=nav)
    expected = pytest.approx((5.2, 100 * stdev(baseline)))
    assert collect_by_key(result_df, "fund_id", "return_pct", "volatility_pct") == {
        1: expected
    }


def test_nav_consistency_uses_only_same_day_assets_and_units(run):
    values_by_fund = {
        1: (10.0009, 1000, 100),
        2: (10.0011, 1000, 100),
        3: (5, 1000, 100),
    }
    values_by_fund |= {4: (5, 1000, 0), 5: (5, None, 100)}
    nav = [
        (fund, series, AS_OF, value)
        for fund in values_by_fund
        for series, value in zip(
            ("@VCOTA", "@PATLIQ", "@QTCOTAS"), values_by_fund[fund]
        )
    ]
    result_df = run(
        quality.nav_consistency, nav=[*nav, (5, "@PATLIQ", days_after_as_of(-1), 1000)]
    )
    assert collect_by_key(result_df, "fund_id", "difference_pct") == pytest.approx(
        {2: 0.011, 3: -50}
    )


def test_validation_counts_nulls_blanks_and_duplicate_rows(run):
    accounts = [("", 1), ("  ", 1), ("\t", None), (None, None), (None, None), ("a", 2)]
    result_df = run(quality.source_validation, fund_accounts=accounts)
    non_empty_df = result_df.filter("row_count > 0")
    assert result_df.count() == 77
    assert collect_by_key(non_empty_df, *result_df.columns[1:]) == {
        "tax_id": (6, 2, 2, 1),
        "account_code": (6, 3, 0, 1),
    }
