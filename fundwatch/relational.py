"""General-purpose relational operations that tolerate data skew."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    floor,
    least,
    lit,
    log1p,
    octet_length,
    pmod,
    sequence,
    signum,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from fundwatch.session import shuffle_partitions

COPIES_PER_BATCH = 10_000
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 64 * 2**20
SALTS = 256
ROWS_PER_TASK = 500_000
CROWDED_ROWS = 50_000

_ANY_NUMBER_OF_PARTITIONS = 2**30

# Ranking buckets values into bands about 0.4% wide, giving under 50,000 bands for any decimal.
_BANDS_PER_LOG_UNIT = 256


def single_row_df(
    spark: SparkSession, schema: StructType, values: Mapping[str, object]
) -> DataFrame:
    """Create a single-row DataFrame without a Python worker. Missing values are null."""
    columns = [lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema]
    return spark.range(1, numPartitions=1).select(*columns)


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return single_row_df(spark, schema, {}).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    No broadcast is forced. Adaptive query execution (AQE) broadcasts a side that is small at
    runtime, and otherwise splits the skewed partitions of ``rows`` across tasks. However, it only
    splits a join whose shuffles no other operator relies on, so not if ``table`` was just grouped
    by the join key or the next step reuses the join's partitioning. Coalescing to more partitions
    than exist prevents both cases without moving any data.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    joined_df = rows.join(table.coalesce(_ANY_NUMBER_OF_PARTITIONS), join_keys, how)
    return joined_df.coalesce(_ANY_NUMBER_OF_PARTITIONS)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt_by: str,
    num_salts: int = SALTS,
) -> DataFrame:
    """Perform an inner ``lookup`` between materialized tables, using salting to split hot keys.

    Rows are salted with a hash of ``salt_by``, and each lookup row is replicated once per salt
    that occurs for its key. A rare key therefore needs one copy, and none more than ``num_salts``.
    """
    salted_df = rows.withColumn("salt", pmod(xxhash64(salt_by), lit(num_salts)))
    replicated_df = salted_df.select(*on, "salt").distinct().join(table, list(on))
    return salted_df.join(replicated_df, [*on, "salt"]).drop("salt")


def broadcast_if_small(table: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast a materialized table of numbers and strings if it is estimated to be small."""
    varlen_cols = [
        name for name, dtype in table.dtypes if dtype in ("string", "binary")
    ]
    row_bytes = sum(
        map(zeroifnull, map(octet_length, varlen_cols)), lit(16 * len(table.columns))
    )
    total_bytes = table.agg(zeroifnull(F.sum(row_bytes))).first()[0]
    return broadcast(table) if total_bytes <= max_bytes else table


def broadcast_if_few_rows(
    table: DataFrame, max_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a narrow, materialized table if its row count is at most ``max_rows``."""
    return broadcast(table) if table.count() <= max_rows else table


def estimate_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate a shuffle partition count that bounds task size for this many narrow rows."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // CROWDED_ROWS)
    return max(2, parallelism, math.ceil(rows / ROWS_PER_TASK))


def prepare_for_shuffle(
    rows: DataFrame, key: str, merge: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    """Pre-aggregate hot keys in narrow ``rows`` ahead of a shuffle on a non-null ``key``.

    Pre-aggregating every key would hold each task's entire input in a hash table, and save little
    when most rows are distinct. So only the rows of hot keys go through ``merge``, and the caller
    must handle the remaining duplicates. Returns the rows and their shuffle partition count.
    """
    size = col("count")
    hot_keys_agg = collect_list(when(size > CROWDED_ROWS, col(key)))
    total, hot_keys = (
        rows.groupBy(key).count().agg(zeroifnull(F.sum(size)), hot_keys_agg).first()
    )
    if hot_keys:
        is_hot_key = col(key).isin(hot_keys)
        rows = rows.filter(~is_hot_key).unionByName(merge(rows.filter(is_hot_key)))
    return rows, estimate_partitions(rows.sparkSession, total)


def repeated(
    rows: DataFrame, count: str, batch_size: int = COPIES_PER_BATCH
) -> DataFrame:
    """Replicate each row by its ``count`` column, which must be positive, and drop that column.

    This lets exact duplicates pass through joins as a single row with a count. Rows with more than
    ``batch_size`` copies are split into batches and repartitioned; the others are not shuffled.
    """
    copies = col(count)
    split_df = (
        rows.filter(copies > batch_size)
        .withColumn("skipped", explode(sequence(lit(0), copies - 1, lit(batch_size))))
        .repartition(shuffle_partitions(rows.sparkSession), *rows.columns, "skipped")
        .withColumn(count, least(copies - col("skipped"), lit(batch_size)))
        .drop("skipped")
    )
    batches_df = rows.filter(copies <= batch_size).unionByName(split_df)
    return batches_df.withColumn(count, explode(sequence(lit(1), copies))).drop(count)


def rank_descending(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Add ``rank`` (1 for the highest ``value``, shared by ties) and ``group_size`` per group.

    A window partitioned by group would sort the whole group in one task. Instead, ties are
    counted, distinct values are ranked within narrow bands, and each band is offset by the row
    count of the higher bands. Neither column may be null.
    """
    as_double = col(value).cast("double")
    band = floor(signum(as_double) * log1p(F.abs(as_double)) * _BANDS_PER_LOG_UNIT)
    ties = (
        rows.groupBy(group, value)
        .agg(F.count("*").alias("ties"))
        .withColumn("band", band)
    )

    group_window = Window.partitionBy(group)
    cumulative_size = F.sum("size").over(group_window.orderBy(desc("band")))
    bands = (
        ties.groupBy(group, "band")
        .agg(F.sum("ties").alias("size"))
        .withColumn("above", cumulative_size - col("size"))
        .withColumn("group_size", F.sum("size").over(group_window))
    )

    cumulative_ties = F.sum("ties").over(
        Window.partitionBy(group, "band").orderBy(desc(value))
    )
    rank = col("above") + cumulative_ties - col("ties") + 1
    ranks = ties.join(bands, [group, "band"]).select(
        group, value, rank.alias("rank"), "group_size"
    )
    return lookup(rows, ranks, [group, value])
