import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from fundwatch.llm.successors import add_next_text
from tests.llm.support import make_documents, edge_case_documents
from tests.support import get_physical_plan


@pytest.mark.parametrize("size", [0, 1, 2, 700])
def test_adds_next_text_in_id_order_with_wraparound(spark, size):
    texts = [text for _, text in edge_case_documents()] + [
        f"text {n}" for n in range(size)
    ]
    rows = list(zip(random.Random(1).sample(range(-(2**61), 2**61), size), texts))
    sorted_rows = [(doc_id, text or "") for doc_id, text in sorted(rows)]
    expected = [
        (*row, next_text)
        for row, (_, next_text) in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    ]
    extra_columns = {name: lit(name) for name in ("place", "arc", "lap", "following")}
    paired_df = add_next_text(make_documents(spark, rows).withColumns(extra_columns))
    assert sorted(map(tuple, paired_df.collect())) == expected
    assert not re.search("Python|SinglePartition", get_physical_plan(paired_df))


def test_duplicate_rows_are_adjacent_and_null_id_sorts_last(spark):
    rows = [(None, "c"), (2, "b"), (1, "a"), (2, "b"), (2, "b")]
    assert Counter(
        map(tuple, add_next_text(make_documents(spark, rows)).collect())
    ) == {
        (1, "a", "b"): 1,
        (2, "b", "b"): 2,
        (2, "b", "c"): 1,
        (None, "c", "a"): 1,
    }
