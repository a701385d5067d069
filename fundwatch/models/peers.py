"""Find the funds with the most similar returns. A move shared by peers is not a pricing error."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    lit,
    map_from_entries,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    zeroifnull,
)

from fundwatch.functions.moves import relative_change
from fundwatch.models.neighbours import nearest_neighbours
from fundwatch.operators.prices import day_pairs


def build_return_vectors(
    nav: DataFrame, start: date, end: date, min_returns: int = 30
) -> DataFrame:
    """Return ``fund_id, vector``: each fund's L2-normalised daily returns over the period.

    Missing returns are filled with zero. Funds with too few returns, or only zeros, are excluded.
    """
    price = col("nav")
    prev_price = col("prev_nav")
    daily_return = relative_change(price, prev_price)
    entry = struct(datediff("nav_date", lit(start)), daily_return)
    days = sequence(lit(0), lit((end - start).days))
    vector = transform(days, lambda day: zeroifnull(col("by_day")[day]) / col("length"))
    return (
        day_pairs(nav, start, end)
        .filter((price > 0) & (prev_price > 0))
        .groupBy("fund_id")
        .agg(
            # The collected list is bounded: at most one entry per day of the period.
            map_from_entries(collect_list(entry)).alias("by_day"),
            sqrt(F.sum(daily_return * daily_return)).alias("length"),
        )
        .filter((size("by_day") >= min_returns) & (col("length") > 0))
        .select("fund_id", vector.alias("vector"))
    )


def approx_peer_funds(
    nav: DataFrame, start: date, end: date, num_peers: int = 5
) -> DataFrame:
    """Return ``fund_id, peer_rank, peer_id, similarity`` for each fund's closest peers.

    Peers are ranked by the cosine similarity of daily returns over the period. The search is
    approximate (see ``neighbours``), but each reported similarity is exact.
    """
    vectors = build_return_vectors(nav, start, end).withColumnRenamed("fund_id", "id")
    return nearest_neighbours(vectors, num_peers).toDF(
        "fund_id", "peer_rank", "peer_id", "similarity"
    )
