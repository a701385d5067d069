"""Aggregate all subtrees at once using the Euler tour technique (Tarjan and Vishkin, 1985).

An Euler tour visits two *arcs* per node, an entry and an exit, with the node's subtree between
them. Each arc's predecessor can be determined locally, so the tour forms a linked list. List
ranking gives every arc its position and the prefix sums of the value columns, and a subtree's total
is the difference between two prefix sums. The cost is independent of both tree depth and node
fan-out.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    isnull,
    lag,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from fundwatch.relational import union_all
from fundwatch.sources.folders import Scratch

BLOCK_NODES = 8192


def aggregate_subtrees(
    tree: DataFrame,
    value_cols: Sequence[str],
    scratch: Scratch,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``node, n_children, enter, exit, n_leaves`` and the subtree sums for each node.

    ``tree`` is a materialized forest of ``node, parent`` (null for a root) and integer
    ``value_cols``. Node IDs range from 0 to 2**62, and children are visited in ID order. ``enter``
    and ``exit`` are 1-based positions in the tree's tour. Performance is best when related nodes
    have nearby IDs.
    """
    sum_cols = ["n_leaves", *value_cols]
    arcs = _build_arcs(tree, value_cols, block_nodes).withColumn(
        "position", lit(1).cast("long")
    )
    ranked = rank_lists(arcs, ["position", *sum_cols], scratch, 2 * block_nodes)

    is_exit = col("item") % 2 == 1
    return ranked.groupBy(shiftright("item", 1).alias("node")).agg(
        F.max("n_children").alias("n_children"),
        F.min("position").alias("enter"),
        F.max("position").alias("exit"),
        *(
            F.sum(when(is_exit, col(name)).otherwise(-col(name))).alias(name)
            for name in sum_cols
        ),
    )


def rank_lists(
    items: DataFrame, value_cols: Sequence[str], scratch: Scratch, block_items: int
) -> DataFrame:
    """Replace each of ``value_cols`` with its inclusive prefix sum along each linked list.

    ``item`` is a numeric ID, and ``before`` is its predecessor, if any. Blocks of at most
    ``block_items`` consecutive IDs are ranked within tasks, leaving one item per contiguous run
    of a list in a block. Runs are then ranked by pointer jumping (Wyllie, 1979), with one
    self-join per doubling round. No two items share a predecessor, so the join key is not skewed.
    """

    def rank_block(block: pa.Table) -> pa.Table:
        return _rank_within_block(block, value_cols)

    fields = [StructField(field.name, field.dataType) for field in items.schema]
    schema = StructType([*fields, StructField("ends_run", BooleanType())])
    local_ranks = scratch.save(
        items.groupBy(_block_id("item", block_items)).applyInArrow(rank_block, schema)
    )

    runs = local_ranks.filter("ends_run").select("item", "before", *value_cols)
    for _ in range(runs.filter("before IS NOT NULL").count().bit_length()):
        runs = scratch.save(_jump_pointers(runs, runs, value_cols).hint("rebalance"))
    return _jump_pointers(local_ranks, runs, value_cols).drop("before", "ends_run")


def _build_arcs(
    tree: DataFrame, value_cols: Sequence[str], block_nodes: int
) -> DataFrame:
    """Build the arcs as ``item, before`` rows. Exit arcs carry the node's values and child count.

    Siblings are linked within each block first, then across each parent's blocks. This avoids skew:
    even a parent of most nodes has only one row per block in its window partition.
    """

    def to_entry_arc(node: Column | str) -> Column:
        return shiftleft(node, 1)

    def to_exit_arc(node: Column | str) -> Column:
        return to_entry_arc(node) + 1

    block_window = Window.partitionBy("parent", _block_id("node", block_nodes)).orderBy(
        "node"
    )
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    children = tree.filter("parent IS NOT NULL").select(
        "parent",
        "node",
        lag("node").over(block_window).alias("elder"),
        F.max("node").over(full_block_window).alias("youngest"),
        count("*").over(full_block_window).alias("siblings"),
    )
    sibling_arcs = children.filter("elder IS NOT NULL").select(
        to_entry_arc("node").alias("item"), to_exit_arc("elder").alias("before")
    )

    # A parent's exit arc is a row with a null ``node``, so it sorts after the last child block.
    parent_window = Window.partitionBy("parent").orderBy(asc_nulls_last("node"))
    exit_rows = tree.select(col("node").alias("parent"), *value_cols)
    n_children = when(isnull("node"), zeroifnull(F.sum("siblings").over(parent_window)))
    boundary_arcs = union_all([children.filter("elder IS NULL"), exit_rows]).select(
        coalesce(to_entry_arc("node"), to_exit_arc("parent")).alias("item"),
        coalesce(
            to_exit_arc(lag("youngest").over(parent_window)), to_entry_arc("parent")
        ).alias("before"),
        n_children.alias("n_children"),
        (n_children == 0).cast("long").alias("n_leaves"),
        *value_cols,
    )
    root_arcs = tree.filter("parent IS NULL").select(to_entry_arc("node").alias("item"))
    return union_all([boundary_arcs, sibling_arcs, root_arcs]).fillna(
        0, ["n_leaves", *value_cols]
    )


def _block_id(id_col: str, block_size: int) -> Column:
    return call_function("div", col(id_col), lit(block_size))


def _rank_within_block(block: pa.Table, value_cols: Sequence[str]) -> pa.Table:
    """Compute prefix sums for each run in a block, and point each item at its run's predecessor."""
    prev_idx = (
        pc.index_in(block["before"], block["item"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    ends_run = np.ones(len(block), bool)
    ends_run[prev_idx[prev_idx >= 0]] = False

    sums = np.column_stack([block[name].to_numpy() for name in value_cols])
    pointer = prev_idx.copy()
    run_head = np.arange(len(block))
    for _ in range(len(block).bit_length()):
        active = np.flatnonzero(pointer >= 0)
        target = pointer[active]
        sums[active] += sums[target]
        run_head[active], pointer[active] = run_head[target], pointer[target]

    updated_cols = dict(
        zip(value_cols, sums.T),
        before=block["before"].take(run_head),
        ends_run=ends_run,
    )
    return pa.table(dict(zip(block.column_names, block.columns)) | updated_cols)


def _jump_pointers(
    items: DataFrame, runs: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Add the preceding run's sums to each item and point the item at that run's predecessor."""
    targets = runs.select(
        col("item").alias("before"), struct("before", *value_cols).alias("run")
    )
    updated_sums = {name: col(name) + col("run")[name] for name in value_cols}
    updated_items = items.join(targets, "before").withColumns(
        updated_sums | {"before": col("run.before")}
    )
    return items.filter("before IS NULL").unionByName(updated_items.drop("run"))
