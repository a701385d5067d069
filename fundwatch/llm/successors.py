"""Pair each document with the next one without a single-partition sort of the corpus.

Documents with adjacent ids are often versions of the same page, and otherwise give a similarity
baseline for unrelated texts. The documents form a ring, which is range-partitioned into *arcs* at
boundary rows sampled by hash, a fixed number per shuffle partition. Each boundary row is also
copied to the end of the previous arc, so one shuffle and a window per arc find every successor.
The choice of boundaries only affects load balancing.
"""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    get,
    inline,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from fundwatch.llm.corpus import select_id_and_text, doc_order_key
from fundwatch.session import shuffle_partitions

ARCS_PER_PARTITION = 16


def add_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text, following``: the next text by id, wrapping from the last to the first.

    All rows are kept, including duplicates. Null ids sort last, and ties are broken by text hash.
    Null texts are treated as empty, long texts are not truncated, and a single document is its own
    successor. Other columns are ignored, and empty input produces no rows.
    """
    sort_key = struct(doc_order_key().alias("id"), xxhash64("text").alias("hash"))
    keyed_docs = select_id_and_text(docs).withColumn("place", sort_key)
    n_arcs = ARCS_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    sampled_rows = keyed_docs.select("place").orderBy(xxhash64("place")).take(n_arcs)
    start_keys = sorted({tuple(row.place) for row in sampled_rows})
    boundaries_json = json.dumps(
        [{"id": doc_id, "hash": text_hash} for doc_id, text_hash in start_keys]
    )
    boundaries = from_json(
        lit(boundaries_json), "array<struct<id: bigint, hash: bigint>>"
    )

    # Rows before the first boundary wrap around to the last arc; lap 1 sorts them after its rows.
    n_passed = col("passed")
    primary = struct(
        (n_passed - 1).alias("arc"), when(n_passed == 0, 1).otherwise(0).alias("lap")
    )
    replica = struct((n_passed - 2).alias("arc"), lit(2).alias("lap"))
    is_boundary = get(boundaries, n_passed - 1) == col("place")
    arc_assignments = inline(
        when(is_boundary, array(primary, replica)).otherwise(array(primary))
    )
    arc_window = Window.partitionBy(pmod("arc", lit(max(len(start_keys), 1)))).orderBy(
        "lap", "place"
    )
    return (
        keyed_docs.withColumn(
            "passed", _bisect_right(boundaries, len(start_keys), col("place"))
        )
        .select("doc_id", "text", "place", arc_assignments)
        .withColumn("following", lead("text").over(arc_window))
        .filter("lap < 2")
        .select("doc_id", "text", "following")
    )


def _bisect_right(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    steps = [2**bit for bit in range(size.bit_length(), -1, -1)]
    return aggregate(lit(steps), lit(0), advance)
