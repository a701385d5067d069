"""Tests for per-client and per-security aggregates against hand-calculated results."""

import pytest

from fundwatch.operators import collateral, exposure, securities, valuation
from tests.support import collect_multiset, collect_by_key, day, make_table, price_table

AS_OF = day("2022-03-11")


def make_table_with_columns(spark, name: str, columns: str, rows):
    return make_table(spark, name, [dict(zip(columns.split(), row)) for row in rows])


def test_reconciliation_uses_latest_records_and_includes_all_clients(spark):
    totals = [(1, 1, 999, 999), (2, 1, 100, 130), (2, 1, 500, 120), (None, 1, 0, 9999)]
    totals += [(1, 2, None, 5), (1, None, 1, 1)]
    items = [
        (1, AS_OF, 1, 40),
        (1, AS_OF, 1, 40),
        (2, AS_OF, 1, 40),
        (3, "2022-03-10", 1, 7),
    ]
    items += [(4, "2022-01-03", 3, None), (5, None, 4, 10), (6, None, None, 10)]
    result_df = collateral.collateral_reconciliation(
        make_table(spark, "collateral", totals),
        make_table_with_columns(
            spark, "collateral_items", "id dataposicao client_id valor", items
        ),
    )
    assert collect_by_key(result_df, *result_df.columns) == {
        1: (100, 130, 2, 80, 20, 30),
        2: (0, 5, 0, 0, 0, 5),
        3: (0, 0, 1, 0, 0, 0),
        4: (0, 0, 0, 0, 0, 0),
    }


def test_net_positions_include_shares_and_exclude_derivatives(spark):
    equity_rows = [
        (1, "X", "VIS", 10),
        (1, "X", "FRA", 5),
        (1, "X", "OPC", 99),
        (2, "X", "TER", 1),
    ]
    result_df = exposure.net_security_positions(
        make_table_with_columns(
            spark, "equity", "client_id cod_isin tipo_merc qtde_tot", equity_rows
        ),
        make_table_with_columns(
            spark, "lent", "client_id cod_isin qtde_acoe", [(1, "X", 3), (1, "X", 3)]
        ),
        make_table_with_columns(
            spark,
            "borrowed",
            "client_id cod_isin qtde_acoe_orig",
            [(1, "X", 21), (1, "Y")],
        ),
    )
    assert collect_multiset(result_df) == {
        (1, "X", 15, 6, 21, 0): 1,
        (1, "Y", 0, 0, 0, 0): 1,
    }


def test_weighted_average_lending_rate_ignores_null_rates(spark):
    lent_rows = [
        (1, "X", 100, 1),
        (1, "X", 300, 5),
        (None, "X", 600, None),
        (2, "X", 0, 99),
    ]
    result_df = securities.lending_book(
        make_table_with_columns(
            spark, "lent", "client_id cod_isin qtde_acoe taxa_remu", lent_rows
        ),
        make_table(spark, "borrowed", []),
    )
    assert collect_multiset(result_df) == {("X", 1000, 0, 1, 0, 4.0, None): 1}


def test_value_history_forward_fills_old_and_weekend_prices(spark):
    nav_df = price_table(
        spark, [(7, "2019-01-02", 2), (7, "2022-03-12", 3), (8, "2022-03-15", 10)]
    )
    rows = [
        (1, "7", 4),
        (1, "7", 1),
        (1, "8", 1),
        (1, "07", 1),
        (2, "7", 1),
        (3, "7", None),
    ]
    holdings_df = make_table_with_columns(
        spark, "holdings", "client_id fund_code qtdcotas", rows
    )
    result_df = valuation.client_value_history(
        holdings_df, nav_df, [1, 3], AS_OF, day("2022-03-15")
    )
    assert collect_by_key(
        result_df, "value_date", "market_value", "priced_funds", "unpriced_funds"
    ) == {
        AS_OF: (pytest.approx(10), 1, 2),
        day("2022-03-14"): (pytest.approx(15), 1, 2),
        day("2022-03-15"): (pytest.approx(25), 2, 1),
    }
