"""Bin packing of document pieces into as few training sequences as possible.

Pieces are hash-partitioned into shards of bounded size, so each shard reflects the corpus's length
distribution. Each shard is packed by an island-model genetic algorithm, with one task per island.
Between epochs, a shuffle migrates each island's best packing to the next island in the ring.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    first,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from fundwatch.llm.bin_evolution import Island
from fundwatch.llm.tokens import SEQUENCE_TOKENS
from fundwatch.session import shuffle_partitions
from fundwatch.sources.folders import materialize

_PACKING_SCHEMA = (
    "shard bigint, island bigint, sizes array<int>, bins array<int>, cost array<bigint>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each island produces ``generations`` offspring per epoch."""

    shard_pieces: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 4
    generations: int = 40
    seed: int = 0

    def __post_init__(self):
        if min(self.shard_pieces, self.islands, self.epochs, self.population) < 1:
            raise ValueError("Shards, islands, epochs and populations cannot be empty")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` within that sequence.

    Only the ``length`` column is read, and it must be between 1 and ``capacity``. Other columns
    pass through, but existing ``sequence_id`` and ``offset`` columns are overwritten. Duplicate
    rows are separate pieces. Offsets start at 0 with no gaps; sequence ids are not consecutive. A
    shard never uses more sequences than best-fit decreasing would.
    """
    keyed_pieces = pieces.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("key"),
        col("length").cast("long").alias("size"),
        struct("*").alias("row"),
    )
    keyed_pieces = materialize(keyed_pieces, "pieces")
    has_valid_size = col("size").between(1, capacity)
    n_rows, n_valid, n_short = keyed_pieces.agg(
        count("*"), count_if(has_valid_size), count_if(col("size") < capacity)
    ).first()
    if n_valid < n_rows:
        raise ValueError(
            f"{n_rows - n_valid} pieces have no length between 1 and {capacity}"
        )

    n_shards = max(1, ceil(n_short / config.shard_pieces))
    shards = (
        keyed_pieces.filter(col("size") < capacity)
        .groupBy(pmod(xxhash64("key"), lit(n_shards)).alias("shard"))
        .agg(sort_array(collect_list(struct("size", "key")), asc=False).alias("items"))
    )
    sequence_window = Window.partitionBy("shard", "bins").orderBy("items.key")
    assignments = (
        shards.join(_find_best_packings(shards, capacity, config), "shard")
        .select("shard", inline(arrays_zip("items", "bins")))
        .select(
            "items.key",
            first("items.key").over(sequence_window).alias("sequence_id"),
            (F.sum("items.size").over(sequence_window) - col("items.size")).alias(
                "offset"
            ),
        )
    )
    return keyed_pieces.join(assignments, "key", "left").select(
        "row.*",
        coalesce("sequence_id", "key").alias("sequence_id"),
        zeroifnull("offset").alias("offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed ``token_pieces`` into rows of ``sequence_id, ids, doc_ids, offsets``.

    The offsets mark document boundaries so that a trainer can mask cross-document attention.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _find_best_packings(
    shards: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return ``shard, bins`` with each shard's lowest-cost packing across all islands."""
    packings = shards.select(
        "shard",
        explode(sequence(lit(0).cast("long"), lit(config.islands - 1))).alias("island"),
        col("items.size").cast("array<int>").alias("sizes"),
    )
    for epoch in range(config.epochs):
        packings = _run_epoch(packings, epoch, capacity, config)
    best_packing = min_by("bins", struct("cost", "bins"))
    return packings.groupBy("shard").agg(best_packing.alias("bins"))


def _run_epoch(
    packings: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    def evolve_group(rows: pa.Table) -> pa.Table:
        return _evolve_island(rows, epoch, capacity, config)

    repartitioned = packings.repartition(
        shuffle_partitions(packings.sparkSession), "shard", "island"
    )
    return repartitioned.groupBy("shard", "island").applyInArrow(
        evolve_group, _PACKING_SCHEMA
    )


def _evolve_island(
    rows: pa.Table, epoch: int, capacity: int, config: EvolutionConfig
) -> pa.Table:
    """Evolve one island and migrate a copy of its best packing to the next island."""
    shard = rows["shard"][0].as_py()
    island_id = rows["island"][0].as_py()
    sizes = rows["sizes"][0]
    rng = np.random.default_rng([config.seed, shard, island_id, epoch])
    island = Island(sizes.values.to_numpy(), capacity, rng)
    if epoch:
        # Sort so that task retries are deterministic regardless of input row order.
        packings = sorted((bins.values.to_numpy() for bins in rows["bins"]), key=bytes)
    else:
        packings = island.founders(config.population)
    packings = island.evolve(packings, config.population, config.generations)
    target_islands = [island_id] * len(packings) + [(island_id + 1) % config.islands]
    packings.append(packings[0])
    return pa.table(
        {
            "shard": [shard] * len(packings),
            "island": target_islands,
            "sizes": pa.repeat(sizes, len(packings)),
            "bins": pa.array([bins.astype(np.int32) for bins in packings]),
            "cost": [island.cost(packing) for packing in packings],
        }
    )
