"""Check each built-in query against its reference SQL, where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fundwatch.queries.index import all_queries, get_query_sql
from tests.support import assert_matches_sql

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]

# These queries must return rows, or read back their own output, even on empty input.
EMPTY_INPUT_QUERIES = [
    "variation_report",
    "positions_report",
    "alert_backfill",
    "nav_upsert",
    "table_export",
    "clean_price_history",
    "futures_position_history",
    "client_value_at_risk",
    "source_validation",
    "fund_identity_groups",
    "stale_price_reach",
]

CASES = [
    (name, folder) for name in WITH_SQL for folder in ("sample_dir", "awkward_dir")
]
CASES += [(name, "empty_dir") for name in EMPTY_INPUT_QUERIES]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_query_sql(QUERIES[name]), data_dir
        )

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, folder): pool.submit(compare, name, request.getfixturevalue(folder))
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, folder", CASES)
def test_query_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in WITH_SQL])
def test_estimates_are_empty_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
