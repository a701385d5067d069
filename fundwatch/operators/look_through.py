"""Compute clients' look-through exposure to the funds underlying their funds of funds.

An *intermediate* fund has holdings of its own and distributes exposure in proportion to their book
values. Any other fund is *terminal*. Each intermediate fund's allocation to terminal funds is
computed once, as a table of *routes*, and then applied to the exposure of all clients.

The table starts as weighted edges: each fund's direct ``share`` in each ``fund_code``. An edge is
either *resolved* (``arrived``) or *unresolved*, meaning it points to an intermediate fund. Two
steps resolve the edges while keeping the table sparse:

- Graph contraction substitutes a fund with at most one unresolved edge into its holders. This never
  increases the number of unresolved edges, and it solves trees, chains and simple cycles exactly,
  however small their outflow.
- Fixed-point iteration propagates resolved weights along the remaining edges until they converge.

Funds with a higher out-degree are contracted only if convergence is slow, as in a dense cycle with
little outflow.
"""

from itertools import count
from math import inf
from sys import float_info

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when, xxhash64, zeroifnull

from fundwatch.functions.codes import id_to_code
from fundwatch.operators.positions import ClientIds, filter_by_clients
from fundwatch.relational import lookup, union_all
from fundwatch.sources.folders import AppendOnlyScratchTable, Scratch, materialize

HUB_HOLDINGS_THRESHOLD = 100

# Iteration stops once no weight grows by more than this fraction in a round.
_CONVERGENCE_TOLERANCE = 1e-10
_ITERATIONS_PER_ROUND = 8


def holdings_look_through(
    holdings: DataFrame, clients: ClientIds, hub_threshold: int = HUB_HOLDINGS_THRESHOLD
) -> DataFrame:
    """Return each client's exposure to each terminal fund as ``client_id, fund_code, exposure``.

    Exposure in a cycle with no path to a terminal fund is excluded.

    A *hub* is a fund that holds more than ``hub_threshold`` others. To avoid copying its many
    routes to every upstream fund, exposure is propagated in two stages: up to the hubs, then
    onward from them. The threshold does not affect the result.
    """
    positions = (
        holdings.filter(col("valorcorrigido") > 0)
        .dropna(subset=["client_id", "fund_code"])
        .select(
            "client_id",
            "fund_code",
            col("valorcorrigido").cast("double").alias("exposure"),
        )
    )
    held = positions.select(col("fund_code").alias("holder")).distinct()
    by_holder = positions.withColumn("holder", id_to_code(col("client_id")))
    exposure = _sum_exposure(filter_by_clients(positions, clients), "client_id")

    with Scratch(holdings.sparkSession) as scratch:
        edges = scratch.save(
            _sum_exposure(lookup(by_holder, held, "holder", "left_semi"), "holder")
        )
        intermediates = edges.groupBy("holder").agg(
            (F.count("*") > hub_threshold).alias("is_hub")
        )
        hubs = intermediates.filter("is_hub")
        non_hubs = intermediates.filter(~col("is_hub"))

        exposure = materialize(exposure, "invested")
        roots = exposure.select(col("fund_code").alias("holder")).union(
            hubs.select("holder")
        )
        roots = roots.distinct()

        direct_edges = _normalise_shares(edges.withColumnRenamed("exposure", "share"))
        routes = _resolve_routes(direct_edges, non_hubs, roots, scratch)
        exposure = _propagate_exposure(exposure, routes)
        if not hubs.isEmpty():
            hub_edges = lookup(routes, hubs, "holder", "left_semi")
            exposure = _propagate_exposure(
                exposure, _resolve_routes(hub_edges, hubs, roots, scratch)
            )
    return exposure


def _sum_exposure(exposure: DataFrame, owner_col: str) -> DataFrame:
    return exposure.groupBy(owner_col, "fund_code").agg(
        F.sum("exposure").alias("exposure")
    )


def _propagate_exposure(exposure: DataFrame, routes: DataFrame) -> DataFrame:
    """Reallocate exposure along ``routes``, leaving it unchanged for funds without a route."""
    joined = lookup(
        exposure.withColumnRenamed("fund_code", "holder"), routes, "holder", "left"
    )
    is_unmatched = col("share").isNull()
    allocated = joined.select(
        "client_id",
        when(is_unmatched, col("holder"))
        .otherwise(col("fund_code"))
        .alias("fund_code"),
        (col("exposure") * coalesce("share", lit(1.0))).alias("exposure"),
    )
    return _sum_exposure(allocated.filter(col("fund_code").isNotNull()), "client_id")


def _resolve_routes(
    direct_edges: DataFrame,
    intermediates: DataFrame,
    roots: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Return ``holder, fund_code, share`` for ``roots``, resolved through all ``intermediates``.

    Each holder's weights sum to 1. Weight trapped in a closed cycle gets a null ``fund_code``.
    """
    pending = intermediates.select(
        col("holder").alias("fund_code"), lit(False).alias("arrived")
    )
    edges = scratch.save(
        lookup(direct_edges, pending, "fund_code", "left").fillna({"arrived": True})
    )
    max_degree = 1
    while True:
        edges = _filter_reachable(
            _contract_graph(edges, roots, max_degree, scratch), roots, scratch
        )
        routes = _solve_routes_iteratively(edges, scratch)
        if routes is None:
            max_degree *= 2
            continue
        unrouted = edges.select("holder").subtract(routes.select("holder"))
        if unrouted.isEmpty():
            return materialize(
                lookup(routes, roots, "holder", "left_semi"), "look-through"
            )
        sink_edges = unrouted.withColumns({"share": lit(1.0), "arrived": lit(True)})
        edges = scratch.save(
            union_all([lookup(edges, unrouted, "holder", "left_anti"), sink_edges])
        )


def _contract_graph(
    edges: DataFrame, roots: DataFrame, max_degree: int, scratch: Scratch
) -> DataFrame:
    """Contract funds with at most ``max_degree`` unresolved edges until none of them is held.

    A fund is selected if its hash priority is lower than that of all its unresolved successors, so
    a cycle is never removed at once but shrinks to a self-loop. Every other pass also halves all
    simple chains.
    """
    for step in count():
        held = (
            _filter_unresolved(edges)
            .select(col("fund_code").alias("holder"))
            .distinct()
        )
        dst_priority = when(
            ~col("arrived") & ~_is_self_loop(), xxhash64("fund_code", lit(step))
        )
        candidates = (
            edges.groupBy("holder")
            .agg(
                F.count(dst_priority).alias("width"),
                F.min(dst_priority).alias("lowest_lot"),
            )
            .filter(col("width") <= max_degree)
        )
        if candidates.join(held, "holder", "left_semi").isEmpty():
            return edges
        priority = xxhash64("holder", lit(step))
        selected = candidates.filter(
            (col("width") <= 1 - step % 2) | (priority < col("lowest_lot"))
        )
        retained = lookup(edges, held.union(roots), "holder", "left_semi")
        edges = scratch.save(
            _substitute_shares(retained, lookup(edges, selected, "holder", "left_semi"))
        )


def _substitute_shares(edges: DataFrame, replacements: DataFrame) -> DataFrame:
    """Replace edges into the funds in ``replacements`` with those funds' outgoing edges.

    The weight of a resulting self-loop is redistributed over the fund's other edges, or assigned
    to a null ``fund_code`` if there are none.
    """
    next_hops = replacements.select("holder", "fund_code", "share", "arrived")
    next_hops = next_hops.toDF("fund_code", "to", "part", "ends")
    expanded = lookup(_filter_unresolved(edges), next_hops, "fund_code", "left").select(
        "holder",
        when(isnull("part"), col("fund_code")).otherwise(col("to")).alias("fund_code"),
        (col("share") * coalesce("part", lit(1.0))).alias("share"),
        coalesce("ends", "arrived").alias("arrived"),
    )
    # Redirect a self-loop to null with minimal weight, so it matters only if it is the sole edge.
    is_loop = _is_self_loop()
    without_loops = expanded.withColumns(
        {
            "fund_code": when(~is_loop, col("fund_code")),
            "share": when(is_loop, float_info.min).otherwise(col("share")),
            "arrived": col("arrived") | is_loop,
        }
    )
    combined = union_all([edges.filter("arrived"), without_loops])
    merged = combined.groupBy("holder", "fund_code", "arrived").agg(
        F.sum("share").alias("share")
    )
    return _normalise_shares(merged)


def _filter_reachable(
    edges: DataFrame, roots: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the edges of the funds reachable from ``roots``, using breadth-first search."""
    frontier = lookup(edges, roots, "holder", "left_semi")
    visited = AppendOnlyScratchTable(scratch, frontier)
    while not _filter_unresolved(frontier).isEmpty():
        successors = _filter_unresolved(frontier).select(
            col("fund_code").alias("holder")
        )
        unvisited = successors.subtract(visited.read().select("holder"))
        frontier = visited.add(lookup(edges, unvisited, "holder", "left_semi"))
    return scratch.save(visited.read())


def _solve_routes_iteratively(edges: DataFrame, scratch: Scratch) -> DataFrame | None:
    """Solve routes by fixed-point iteration; return None if a round fails to halve the residual."""
    resolved = routes = edges.filter("arrived").drop("arrived")
    unresolved = (
        _filter_unresolved(edges)
        .select("holder", "fund_code", "share")
        .toDF("holder", "via", "weight")
    )
    residual, converged = inf, unresolved.isEmpty()
    while not converged:
        previous = routes.withColumnRenamed("share", "before")
        for step in range(1, _ITERATIONS_PER_ROUND + 1):
            indirect = lookup(
                unresolved, routes.withColumnRenamed("holder", "via"), "via"
            ).select(
                "holder", "fund_code", (col("weight") * col("share")).alias("share")
            )
            routes = _union_and_sum(
                [resolved, indirect, previous]
                if step == _ITERATIONS_PER_ROUND
                else [resolved, indirect]
            )
        routes = scratch.save(routes)
        delta = col("share") - zeroifnull("before")
        has_changed = isnull("before") | (delta > col("share") * _CONVERGENCE_TOLERANCE)
        prev_residual = residual
        residual = routes.filter(has_changed).agg(F.sum(delta)).first()[0]
        routes = routes.drop("before")
        converged = residual is None
        if not converged and residual > prev_residual / 2:
            return None
    return routes


def _union_and_sum(dfs: list[DataFrame]) -> DataFrame:
    combined = union_all(dfs)
    group_keys = ["holder", "fund_code"]
    sum_exprs = [
        F.sum(name).alias(name) for name in combined.columns if name not in group_keys
    ]
    return combined.groupBy(*group_keys).agg(*sum_exprs)


def _filter_unresolved(edges: DataFrame) -> DataFrame:
    return edges.filter(~col("arrived"))


def _is_self_loop() -> Column:
    return ~col("arrived") & (col("fund_code") == col("holder"))


def _normalise_shares(edges: DataFrame) -> DataFrame:
    """Scale each holder's ``share`` values to sum to 1."""
    totals = edges.groupBy("holder").agg(F.sum("share").alias("whole"))
    scaled = lookup(edges, totals, "holder").withColumn(
        "share", col("share") / col("whole")
    )
    return scaled.drop("whole")
