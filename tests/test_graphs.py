"""Compare the iterative graph operators with single-machine reference implementations."""

from collections import defaultdict
from fractions import Fraction
from random import Random

import pytest

from fundwatch.operators.identity import fund_identity_groups
from fundwatch.operators.look_through import holdings_look_through
from fundwatch.operators.ownership import stale_price_reach
from fundwatch.queries import holdings as holdings_queries
from tests.support import collect_by_key, connect_duckdb, make_table, saved_tables


def holdings_table(spark, rows):
    columns = ("client_id", "fund_code", "valorcorrigido", "qtdcotas")
    return make_table(
        spark, "holdings", [dict(zip(columns, (*row, row[-1]))) for row in rows]
    )


def exact_exposures(rows, clients) -> dict:
    """Compute exposures by eliminating intermediate funds one at a time, using exact fractions."""
    graph = defaultdict(lambda: defaultdict(Fraction))
    for client, fund, value in rows:
        if None not in (client, fund, value) and Fraction(str(value)) > 0:
            graph[str(client)][fund] += Fraction(str(value))
    exposures = {
        client: graph[str(client)].copy()
        for client in set(clients)
        if str(client) in graph
    }
    while graph:
        fund, targets = graph.popitem()
        targets.pop(fund, None)
        total = sum(targets.values())
        for holdings in [*graph.values(), *exposures.values()]:
            if fund in holdings:
                inflow = holdings.pop(fund)
                for target, value in targets.items():
                    holdings[target] += inflow * value / total
                if not targets:
                    holdings[None] += inflow
    return {
        (c, f): float(v)
        for c, by_fund in exposures.items()
        for f, v in by_fund.items()
        if f is not None
    }


def assert_exposures(result_df, rows, clients):
    exposures = {
        (row.client_id, row.fund_code): row.exposure for row in result_df.collect()
    }
    assert exposures == pytest.approx(exact_exposures(rows, clients), rel=1e-9, abs=0)


def test_identity_groups_handle_long_chains_and_skewed_codes(spark):
    chain_ids = [f"c{i:03d}" for i in range(150)]
    Random(3).shuffle(chain_ids)
    hub_ids = [f"h{i:03d}" for i in range(300)]
    accounts = [
        (tax_id, (n + step) * 10)
        for n, tax_id in enumerate(chain_ids, 100)
        for step in (0, 1)
    ]
    accounts += [(tax_id, 70 + i % 10) for i, tax_id in enumerate(hub_ids)]
    accounts += [("lone", 5), ("alone", 5), ("none", None), (None, 1001), (None, 71)]

    groups = fund_identity_groups(make_table(spark, "fund_accounts", accounts * 2))
    assert collect_by_key(groups, "tax_id", "group_id", "group_size") == {
        **dict.fromkeys(chain_ids, ("c000", 150)),
        **dict.fromkeys(hub_ids, ("h000", 300)),
        **{tax_id: (tax_id, 1) for tax_id in ("lone", "alone", "none")},
    }


def collect_stale_price_reach(spark, rows, stale_funds) -> dict:
    stale_df = make_table(
        spark, "holdings", [{"fund_code": str(fund)} for fund in stale_funds]
    )
    impact_df = stale_price_reach(
        stale_df.select("fund_code"), holdings_table(spark, rows)
    )
    return collect_by_key(impact_df, "client_id", "depth", "stale_fund_id")


def test_stale_price_impact_traverses_deep_chains_and_cycles(spark):
    chain = [(fund + 1, str(fund), 1) for fund in range(100, 600)]
    edge_cases = [
        (100, "103", 1),
        (30, "120", 1),
        (30, "5", 1),
        (30, "100", 1),
        (31, "05", 1),
        (32, "5", 0),
        (33, "34", 1),
        (34, "33", 1),
        (None, "5", 1),
    ]
    assert collect_stale_price_reach(
        spark, chain + edge_cases, stale_funds=[5, 100]
    ) == {
        **{100 + depth: (depth, 100) for depth in range(1, 501)},
        100: (4, 100),
        30: (1, 5),
    }


def test_stale_price_impact_matches_breadth_first_search(spark):
    rng = Random(9)
    holders = rng.choices(range(3000), k=4500)
    rows = [(holder, str(holder + rng.randint(-9, 4)), 1) for holder in holders]
    stale_funds = rng.sample(range(3000), 150)

    expected, frontier, depth = {}, {str(fund): fund for fund in stale_funds}, 0
    while frontier:
        depth, discovered = depth + 1, defaultdict(list)
        for holder, fund, _ in rows:
            if fund in frontier and holder not in expected:
                discovered[holder].append(frontier[fund])
        expected |= {
            holder: (depth, min(sources)) for holder, sources in discovered.items()
        }
        frontier = {str(holder): min(sources) for holder, sources in discovered.items()}
    assert depth > 8
    assert collect_stale_price_reach(spark, rows, stale_funds) == expected


def test_stale_price_impact_does_not_rewrite_deep_branching_graph_each_iteration(spark):
    rows = [
        (fund, str(fund // 2 * 2 - step), 1) for fund in range(2, 26) for step in (1, 2)
    ]
    with saved_tables() as saved:
        assert collect_stale_price_reach(spark, rows, [0, 1]) == {
            fund: (fund // 2, 0) for fund in range(2, 26)
        }
    assert sum(map(len, saved)) <= 3 * len(rows)


def test_look_through_keeps_large_cross_holding_graph_sparse(spark):
    rng, funds = Random(5), range(100, 2100)
    rows = [(fund, str(held), 1) for fund in funds for held in rng.sample(funds, 3)]
    rows += [(fund, "END", 3) for fund in funds] + [(1, "100", 50)]
    with saved_tables() as saved:
        result_df = holdings_look_through(holdings_table(spark, rows), [1])
    assert collect_by_key(result_df, "fund_code", "exposure") == {
        "END": pytest.approx(50, rel=1e-9)
    }
    assert max(map(len, saved)) <= len(rows)


def test_look_through_resolves_closed_and_nearly_closed_cliques(spark):
    def make_clique(funds):
        return [
            (fund, str(held), 10**12)
            for fund in funds
            for held in funds
            if held != fund
        ]

    rows = make_clique(range(10, 14)) + make_clique(range(20, 28))
    rows += [(10, "A", 1), (12, "B", 3), (1, "11", 100), (1, "20", 5)]
    assert_exposures(holdings_look_through(holdings_table(spark, rows), [1]), rows, [1])


def test_look_through_does_not_redistribute_hub_exposure_lost_in_closed_cycle(spark):
    rows = [
        (fund, str(held), 1)
        for fund in (20, 21, 22)
        for held in (20, 21, 22)
        if held != fund
    ]
    rows += [(10, fund, 1) for fund in ("20", "A", "B")] + [
        (11, f, 1) for f in ("10", "12", "C")
    ]
    rows += [(12, str(fund), 1) for fund in (20, 21, 22)] + [(1, "11", 9)]
    assert_exposures(
        holdings_look_through(holdings_table(spark, rows), [1], 2), rows, [1]
    )


def test_look_through_resolves_slowly_converging_cycles_closed_cycles_and_deep_chains(
    spark,
):
    nearly_closed_cycle = [(10, "11", 10**12), (11, "12", 1), (12, "10", 10**12)]
    exit_edges = [(10, "A", 1), (12, "B", 3)]
    closed_cycle = [
        (20, "21", 1),
        (21, "20", 1),
        (22, "22", 5),
        (23, "20", 1),
        (23, "A", 1),
    ]
    chain = [
        (n, fund, v)
        for n in range(30, 70)
        for fund, v in ((str(n + 1), 1), (f"E{n}", 99))
    ]
    investors = [
        (1, "10", 100),
        (1, "23", 8),
        (2, "22", 1),
        (3, "30", 1),
        (3, "010", 2),
    ]
    rows = (
        nearly_closed_cycle
        + exit_edges
        + closed_cycle
        + chain
        + investors
        + [(3, "Z", 0)]
    )
    clients = [1, 2, 3, 3, 12, 999]
    assert_exposures(
        holdings_look_through(holdings_table(spark, rows), clients), rows, clients
    )


@pytest.mark.parametrize("hub_holdings", [0, 2])
def test_look_through_is_independent_of_hub_threshold(spark, hub_holdings):
    randrange = Random(8).randrange
    rows = [(randrange(15), str(randrange(25)), 1 + randrange(9)) for _ in range(40)]
    rows += [
        (1, "90", 5),
        (90, "91", 1),
        (91, "90", 1),
        *[(92, f, 1) for f in ("90", "91", "92")],
    ]
    rows += [(2, "92", 3), (None, "1", 1), (3, None, 1), (4, "5", None)]
    result_df = holdings_look_through(
        holdings_table(spark, rows), range(8), hub_holdings
    )
    assert_exposures(result_df, rows, range(8))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_look_through_matches_reference_on_full_datasets(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    connection = connect_duckdb(data_dir)
    rows = connection.sql(
        "SELECT client_id, fund_code, valorcorrigido FROM holdings"
    ).fetchall()
    clients = [client for (client,) in connection.sql("FROM watchlist").fetchall()]
    assert_exposures(
        holdings_queries.holdings_look_through(spark, data_dir), rows, clients
    )
