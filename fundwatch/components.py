"""Connected components of a graph represented as a DataFrame of edges.

Uses the alternating large-star and small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). In practice the number of iterations is logarithmic
in the length of the longest path, and no step increases the edge count.

An *edge* is a row ``high, low`` of two node ids with ``high > low``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, when

from fundwatch.relational import lookup
from fundwatch.sources.folders import Scratch, materialize


def find_connected_components(
    edges: DataFrame, output_scratch: Scratch | None = None
) -> DataFrame:
    """Return an edge from each non-root node to its component's root, the smallest node.

    A *leaf* has a single edge, to a smaller node, and inherits that node's component. Leaves are
    pruned before each iteration, so later iterations only process the few long paths.

    The result persists in shared storage, or only for the lifetime of ``output_scratch`` if given.
    """
    with Scratch(edges.sparkSession) as scratch:
        pruned_leaves = []
        while True:
            flagged_edges = scratch.save(_flag_leaves(scratch.save(edges)))
            pruned_leaves.append(flagged_edges.filter("is_leaf").drop("is_leaf"))
            remaining_edges = flagged_edges.filter(~col("is_leaf"))
            if remaining_edges.isEmpty():
                break
            edges = _small_star(_large_star(remaining_edges))

        components = pruned_leaves.pop()
        for leaves in reversed(pruned_leaves):
            components = scratch.save(
                components.unionByName(_extend_edges(leaves, components))
            )
        return (
            output_scratch.save(components)
            if output_scratch
            else materialize(components, "components")
        )


def _flag_leaves(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(explode(array("low", "high")).alias("high"))
    return lookup(
        edges, endpoints.groupBy("high").agg((count("*") == 1).alias("is_leaf")), "high"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's minimum neighbour, if it is smaller."""
    return _extend_edges(edges, edges.groupBy("high").agg(F.min("low").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined_df = lookup(edges, min_neighbours, "high")
    return joined_df.select(node.alias("high"), col("lowest").alias("low")).distinct()


def _extend_edges(edges: DataFrame, parent_edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with its parent in ``parent_edges``, if it has one."""
    next_hops = parent_edges.select(
        col("high").alias("via"), col("low").alias("beyond")
    )
    joined_df = lookup(edges.withColumnRenamed("low", "via"), next_hops, "via", "left")
    return joined_df.select("high", coalesce("beyond", "via").alias("low"))
