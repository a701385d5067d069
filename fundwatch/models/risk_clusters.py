"""Cluster funds by price behaviour, as a basis for per-cluster alert thresholds.

The baseline is to split the funds into equal-sized buckets by mean move. K-means is initialised
from exactly that split, which MLlib's DataFrame estimator does not support. Iterations never
increase the within-cluster variance, so the result is at least as good as the baseline and needs
no random seed.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rint,
    spark_partition_id,
    stddev_pop,
    struct,
    when,
)

from fundwatch.operators.prices import daily_prices, with_previous_price
from fundwatch.sources.folders import Scratch, materialize

FEATURES = ("mean_move", "up_share")

# K-means has converged when at most this fraction of the funds would be reassigned.
CONVERGENCE_FRACTION = 0.01

# A feature whose standard deviation is below this fraction of its mean is treated as constant.
_ROUNDING_TOLERANCE = 1e-12


def price_behaviour(nav: DataFrame, min_moves: int = 20) -> DataFrame:
    """Compute ``fund_id, mean_move, up_share`` over each fund's successive positive prices.

    A move is a percentage of the higher of its two prices, so a pricing error and its reversal
    have the same magnitude and neither exceeds 100.
    """
    price, previous = col("nav"), col("prev_nav")
    move = (
        F.abs(price - previous).cast("double")
        / greatest(price, previous).cast("double")
        * 100
    )
    return (
        with_previous_price(daily_prices(nav).filter(price > 0))
        .filter(previous.isNotNull())
        .groupBy("fund_id")
        .agg(
            count("*").alias("moves"),
            avg(move).alias("mean_move"),
            avg((price > previous).cast("double")).alias("up_share"),
        )
        .filter(col("moves") >= min_moves)
        .drop("moves")
    )


def fund_risk_clusters(behaviour: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a 0-based ``cluster`` to ``price_behaviour`` rows by k-means on standardised features.

    Each iteration is one aggregation over the funds, and only per-cluster summaries are collected.
    """
    with Scratch(behaviour.sparkSession) as scratch:
        sorted_funds = scratch.save(behaviour).orderBy("mean_move", "fund_id")
        funds = materialize(
            sorted_funds.withColumns(
                {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
            ),
            "price-behaviour",
        )
    scales = _compute_feature_scales(funds)
    cluster = _distributed_ntile(funds, num_clusters)
    centroids, _ = _kmeans_step(funds, cluster, cluster)
    while len(centroids) > 1:
        nearest = _nearest_centroid(centroids, scales)
        centroids, reassigned_fraction = _kmeans_step(funds, nearest, cluster)
        if reassigned_fraction <= CONVERGENCE_FRACTION:
            break
        cluster = nearest
    return funds.select(*behaviour.columns, cluster.alias("cluster"))


def _compute_feature_scales(funds: DataFrame) -> list[float]:
    """Return the factor that scales each feature to unit variance, or zero if it is constant."""

    def scale(name: str) -> Column:
        stddev = stddev_pop(name)
        has_variance = stddev > F.abs(avg(name)) * _ROUNDING_TOLERANCE
        return when(has_variance, 1 / stddev).otherwise(0.0)

    return list(funds.agg(*[scale(name) for name in FEATURES]).first())


def _distributed_ntile(funds: DataFrame, num_buckets: int) -> Column:
    """Compute ``ntile`` from the sorted funds' partition sizes, avoiding a single-partition sort.

    ``serial`` increases across the global sort order and is consecutive within a partition.
    """
    partitions = sorted(
        funds.groupBy("part").agg(F.min("serial"), count("*")).collect()
    )
    end_offsets = list(accumulate(size for _, _, size in partitions))
    bucket_size, remainder = divmod(end_offsets[-1] if end_offsets else 0, num_buckets)
    bucket = lit(0)
    for i in range(1, num_buckets):
        boundary = i * bucket_size + min(i, remainder)
        for (_, first_serial, size), end in zip(partitions, end_offsets):
            if end - size <= boundary < end:
                bucket += (
                    col("serial") >= first_serial + boundary - (end - size)
                ).cast("int")
    return bucket


def _kmeans_step(
    funds: DataFrame, cluster: Column, prev_cluster: Column
) -> tuple[dict[int, list[float]], float]:
    """Return each cluster's centroid and the fraction of funds reassigned from ``prev_cluster``."""
    summary = (
        funds.select(
            *FEATURES, cluster.alias("cluster"), prev_cluster.alias("previous")
        )
        .groupBy("cluster")
        .agg(
            array(*[avg(name) for name in FEATURES]).alias("mean"),
            count("*").alias("funds"),
            count_if(col("cluster") != col("previous")).alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in summary) / max(
        sum(row.funds for row in summary), 1
    )
    return {row.cluster: row.mean for row in summary}, reassigned_fraction


def _nearest_centroid(centroids: dict[int, list[float]], scales: list[float]) -> Column:
    def build_candidate(cluster_id: int, centroid: list[float]) -> Column:
        diffs = [
            (col(n) - mean) * scale
            for n, mean, scale in zip(FEATURES, centroid, scales)
        ]
        # Round so that funds cannot oscillate between centroids that differ only in the last bit.
        distance = rint(sum(diff * diff for diff in diffs) / _ROUNDING_TOLERANCE)
        return struct(distance.alias("distance"), lit(cluster_id).alias("cluster"))

    return least(
        *[
            build_candidate(cluster_id, centroid)
            for cluster_id, centroid in sorted(centroids.items())
        ]
    )["cluster"]
