"""Find clients exposed to a stale fund, directly or through funds of funds.

Funds are also clients, so holdings form a multi-level graph that may contain cycles. The search
runs only on the fund-to-fund subgraph. The far more numerous holdings of ordinary clients are
joined once, at the end.

A *path* row ``fund_id, via, steps`` means that ``fund_id`` reaches ``via`` in ``steps`` hops.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)

from fundwatch.functions.codes import code_to_id
from fundwatch.relational import lookup, union_all
from fundwatch.sources.folders import AppendOnlyScratchTable, Scratch, materialize


def stale_price_reach(stale: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return ``client_id, depth, stale_fund_id`` for each client with a path to a stale fund.

    ``depth`` is the length of the shortest path (1 for a direct holding), and ``stale_fund_id`` is
    the smallest stale fund id at that depth.
    """
    edges = (
        holdings.filter(col("qtdcotas") > 0)
        .select("client_id", code_to_id(col("fund_code")), lit(1).cast("bigint"))
        .toDF("fund_id", "via", "steps")
        .dropna()
    )
    held_funds = edges.select(col("via").alias("fund_id")).distinct()
    fund_id = code_to_id(col("fund_code"))
    sources = stale.select(fund_id, lit(0).cast("bigint"), fund_id)

    with Scratch(holdings.sparkSession) as scratch:
        sources = scratch.save(sources.toDF("fund_id", "depth", "stale_fund_id"))
        fund_edges = lookup(edges, held_funds, "fund_id", "left_semi").distinct()
        paths = scratch.save(lookup(fund_edges, sources, "fund_id", "left_anti"))
        degree_one = paths.groupBy("fund_id").count().filter("count = 1")
        shortcuts = _compress_paths(
            lookup(paths, degree_one, "fund_id", "left_semi"), scratch
        )
        branching = _extend_paths(
            lookup(paths, degree_one, "fund_id", "left_anti"), shortcuts
        )
        reached = _search_shortest_paths(sources, scratch.save(branching), scratch)
        reached = materialize(
            reached.union(_find_nearest_stale_funds(shortcuts, reached)), "stale-reach"
        )

    holders = _find_nearest_stale_funds(edges, reached).withColumn(
        "depth", col("depth").cast("int")
    )
    return holders.withColumnRenamed("fund_id", "client_id")


def _compress_paths(paths: DataFrame, scratch: Scratch) -> DataFrame:
    """Compress chains of single-holding funds by pointer jumping, halving them in each pass.

    Some acyclic paths finish in every pass, so once the number of extended paths stops changing,
    those paths all end in cycles and are dropped.
    """
    prev_extended_count = None
    while True:
        paths = scratch.save(_extend_paths(paths, paths))
        extended_count = paths.filter("moved").count()
        if extended_count in (0, prev_extended_count):
            return paths.filter("NOT moved")
        prev_extended_count = extended_count


def _extend_paths(paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    """Extend each path with the single path in ``next_paths`` that starts at its end, if any."""
    extensions = next_paths.select("fund_id", "via", "steps").toDF(
        "via", "beyond", "further"
    )
    return lookup(paths, extensions, "via", "left").select(
        "fund_id",
        coalesce("beyond", "via").alias("via"),
        (col("steps") + zeroifnull("further")).alias("steps"),
        isnotnull("beyond").alias("moved"),
    )


def _search_shortest_paths(
    sources: DataFrame, paths: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find shortest paths from the stale funds. Each pass joins and writes only improved rows."""
    visited = AppendOnlyScratchTable(scratch, sources)
    frontier = sources
    while not frontier.isEmpty():
        known = visited.read().toDF("known_id", "known_depth", "known_source")
        no_improvement = expr("(known_depth, known_source) <= (depth, stale_fund_id)")
        is_dominated = (col("fund_id") == col("known_id")) & no_improvement
        frontier = visited.add(
            _find_nearest_stale_funds(paths, frontier).join(
                known, is_dominated, "left_anti"
            )
        )
    return _select_best_per_fund(visited.read())


def _find_nearest_stale_funds(paths: DataFrame, reached: DataFrame) -> DataFrame:
    """Find each holder's nearest stale fund through its paths to the ``reached`` funds."""
    joined = lookup(paths, reached.withColumnRenamed("fund_id", "via"), "via")
    return _select_best_per_fund(
        joined.withColumn("depth", col("depth") + col("steps"))
    )


def _select_best_per_fund(candidates: DataFrame) -> DataFrame:
    best = F.min(struct("depth", "stale_fund_id")).alias("best")
    return candidates.groupBy("fund_id").agg(best).select("fund_id", "best.*")
