"""Tests for position extracts and their consolidation."""

from itertools import product

import pytest
from hypothesis import strategies as st

from fundwatch.operators import positions
from fundwatch.sources.catalog import Sources
from tests.support import collect_multiset

SIDES = ("borrowed", "lent", "equity")
SECURITIES = ("cod_isin_btctoma", "cod_isin_btcdoad", "cod_isin_aot")

side_rows = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["X", "Y", None])), max_size=20
)


@pytest.mark.parametrize("table", positions.POSITION_TABLES)
def test_client_list_and_dataframe_produce_same_extract(spark, awkward_dir, table):
    positions_df, watchlist = (
        Sources.in_folder(spark, awkward_dir).read_all([table, "watchlist"]).values()
    )
    client_ids = [row.client_id for row in watchlist.collect()]
    extract = positions.EXTRACTS[table]
    reordered_df = positions_df.select(*reversed(positions_df.columns))
    assert (
        collect_multiset(extract(positions_df, watchlist))
        == collect_multiset(extract(reordered_df, client_ids))
        != {}
    )
