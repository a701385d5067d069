"""Approximate nearest neighbour search over unit vectors, with cost linear in their number.

Vectors are only compared within *groups* of bounded size. The initial groups are the LSH buckets
of a few random projections. Each later iteration compares a vector's neighbours with each other,
since a neighbour's neighbour is likely to be near (NN-Descent: Dong et al., "Efficient K-Nearest
Neighbor Graph Construction", 2011). This repeats until the neighbour lists converge.

A skewed group, such as many duplicates of one vector, is salted into several subgroups.

Most of the cost is in shuffling each vector to its groups. It is therefore quantised to a *code* a
quarter of its size, and sent only to groups with pairs left to compare. The full-precision vectors
are used again at the end to rerank the candidates.
"""

import math

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
    zeroifnull,
)

from fundwatch.models import vector_blocks
from fundwatch.models.vector_blocks import (
    CODE_SCHEMA,
    MATCH_SCHEMA,
    SEAT_SCHEMA,
    best_matches,
    max_quantisation_error,
    encoded,
    assign_lsh_buckets,
    true_similarities,
)
from fundwatch.relational import lookup
from fundwatch.session import shuffle_partitions
from fundwatch.sources.folders import Scratch, materialize

cloudpickle.register_pickle_by_value(vector_blocks)

GROUP_ROWS = 64
PROJECTIONS = 6

# Shuffle cost per vector does not depend on bucket size, and better initial neighbours save
# iterations. LSH buckets are therefore this large, unless all vectors would fall into one.
LARGE_CELL_ROWS = 16_384

# Small groups are passed to NumPy in bundles of about this many rows.
BUNDLE_ROWS = 8192

# Extra candidates kept per vector beyond the requested count, to improve recall.
SPARE_NEIGHBOURS = 10

# Converged once an iteration changes at most this fraction of the requested neighbours.
SETTLED_SHARE = 0.02

_BELOW_ANY_SIMILARITY = -2.0


def nearest_neighbours(
    vectors: DataFrame, count: int, group_size: int = GROUP_ROWS
) -> DataFrame:
    """Return ``id, rank, neighbour, similarity`` for each vector's top ``count`` neighbours.

    If there are fewer than ``count`` other vectors, all of them are returned. ``vectors`` must have
    a unique ``id`` and a unit-norm ``vector``. Every similarity is the pair's exact cosine.
    """
    num_candidates = count + SPARE_NEIGHBOURS
    group_size = max(group_size, 4 * num_candidates)
    with Scratch(vectors.sparkSession) as scratch:
        vectors = scratch.save(vectors.select("id", "vector"))
        num_vectors, dimensions = vectors.agg(
            F.count("*"), zeroifnull(F.max(size("vector")))
        ).first()
        bucket_size = (
            max(group_size, LARGE_CELL_ROWS)
            if num_vectors > LARGE_CELL_ROWS
            else group_size
        )
        num_bits = (num_vectors // bucket_size).bit_length()
        num_bundles = max(1, math.ceil(2 * num_candidates * num_vectors / BUNDLE_ROWS))
        codes = scratch.save(
            vectors.mapInArrow(lambda batches: map(encoded, batches), CODE_SCHEMA)
        )

        def assign_buckets(batches):
            return (
                assign_lsh_buckets(batch, PROJECTIONS, num_bits) for batch in batches
            )

        assignments = vectors.mapInArrow(assign_buckets, SEAT_SCHEMA).withColumn(
            "is_new", lit(True)
        )
        assignments = scratch.save(_assign_subgroups(assignments, bucket_size))
        members = codes.withColumn("to_beat", lit(_BELOW_ANY_SIMILARITY))
        matches = _compare_within_groups(
            assignments, members, num_candidates, num_bundles
        )
        while True:
            knn_graph = scratch.save(_top_k_matches(matches, num_candidates))
            top_k = knn_graph.filter(col("rank") <= count)
            if top_k.filter("is_new").count() <= SETTLED_SHARE * count * num_vectors:
                candidates = _select_rerank_candidates(
                    knn_graph, count, 2 * max_quantisation_error(dimensions)
                )
                return materialize(
                    _rerank_exact(candidates, vectors, count), "neighbours"
                )
            assignments = scratch.save(
                _assign_subgroups(
                    _build_neighbour_groups(knn_graph), group_size, before=assignments
                )
            )
            members = _with_similarity_threshold(codes, knn_graph, num_candidates)
            previous_matches = knn_graph.drop("rank").withColumn("is_new", lit(False))
            matches = previous_matches.unionByName(
                _compare_within_groups(
                    assignments, members, num_candidates, num_bundles
                )
            )


def _build_neighbour_groups(knn_graph: DataFrame) -> DataFrame:
    """Build one group per vector from its neighbours and reverse neighbours."""
    edges = knn_graph.select("id", col("neighbour").alias("group"), "is_new")
    assignments = edges.union(edges.select("group", "id", "is_new"))
    return assignments.groupBy("id", "group").agg(bool_and("is_new").alias("is_new"))


def _with_similarity_threshold(
    rows: DataFrame, knn_graph: DataFrame, rank: int
) -> DataFrame:
    """Add ``to_beat``: the similarity between each ``id`` and its neighbour at ``rank``."""
    thresholds = knn_graph.filter(col("rank") == rank).select(
        "id", col("similarity").alias("to_beat")
    )
    return rows.join(thresholds, "id", "left").fillna(
        {"to_beat": _BELOW_ANY_SIMILARITY}
    )


def _assign_subgroups(
    assignments: DataFrame, group_size: int, before: DataFrame | None = None
) -> DataFrame:
    """Add each row's subgroup (``part``) and its group's subgroup count (``parts``).

    If that count differs from the previous iteration (``before``), the group has been repartitioned
    and all its rows are marked as new. Unsplit groups with no new rows are dropped.
    """
    num_parts = col("parts")
    is_repartitioned = lit(False)
    groups = assignments.groupBy("group").agg(
        ceil(F.count("*") / group_size).alias("parts"),
        bool_or("is_new").alias("has_new"),
    )
    if before is not None:
        previous_splits = (
            before.filter(num_parts > 1)
            .groupBy("group")
            .agg(F.max(num_parts).alias("parts_before"))
        )
        groups = groups.join(previous_splits, "group", "left")
        is_repartitioned = num_parts != coalesce("parts_before", lit(1))
    salt = pmod(xxhash64("group", "id"), num_parts)
    return lookup(
        assignments,
        groups.filter(col("has_new") | is_repartitioned | (num_parts > 1)),
        "group",
    ).select(
        "id",
        "group",
        salt.alias("part"),
        num_parts,
        (col("is_new") | is_repartitioned).alias("is_new"),
    )


def _compare_within_groups(
    assignments: DataFrame, members: DataFrame, num_candidates: int, num_bundles: int
) -> DataFrame:
    def find_matches(bundle: pa.Table) -> pa.Table:
        return best_matches(bundle, num_candidates)

    return (
        lookup(assignments.drop("parts"), members, "id")
        .withColumn("bundle", pmod(xxhash64("group", "part"), lit(num_bundles)))
        # Use a fixed partition count, as the cost is driven by the dot products, not the data size.
        .repartition(shuffle_partitions(assignments.sparkSession), "bundle")
        .groupBy("bundle")
        .applyInArrow(find_matches, MATCH_SCHEMA)
        .withColumn("is_new", lit(True))
    )


def _top_k_matches(matches: DataFrame, count: int) -> DataFrame:
    """Return each vector's top ``count`` matches.

    A pair found by several groups has the same similarity and rank in each, and is deduplicated.
    """
    return (
        matches.withColumn("rank", dense_rank().over(_similarity_window()))
        .filter(col("rank") <= count)
        .groupBy("id", "rank", "neighbour", "similarity")
        .agg(bool_and("is_new").alias("is_new"))
    )


def _select_rerank_candidates(
    knn_graph: DataFrame, count: int, margin: float
) -> DataFrame:
    """Select each vector's top ``count`` neighbours, plus any within the rounding ``margin``."""
    within_margin = col("similarity") >= col("to_beat") - margin
    return (
        _with_similarity_threshold(knn_graph, knn_graph, count)
        .filter(within_margin)
        .select("id", "neighbour")
    )


def _rerank_exact(pairs: DataFrame, vectors: DataFrame, count: int) -> DataFrame:
    return (
        lookup(pairs, vectors.toDF("neighbour", "other"), "neighbour")
        .join(vectors, "id")
        .mapInArrow(lambda batches: map(true_similarities, batches), MATCH_SCHEMA)
        .withColumn("rank", row_number().over(_similarity_window()))
        .filter(col("rank") <= count)
        .select("id", "rank", "neighbour", "similarity")
    )


def _similarity_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy(desc("similarity"), "neighbour")
