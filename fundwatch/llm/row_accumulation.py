"""Pairwise L1 distances between sparse rows, using Gustavson's row-wise accumulation (1978).

A row has *postings* for the terms it contains and a *baseline* value for all other terms. The
distance between two rows starts as their absolute baseline difference times the number of terms.
Each row's postings then correct it assuming no terms are shared, which needs no join. To correct
for the shared terms, a row scatters its postings through an inverted index of its peers into one
dense accumulator, so pairs of postings are never written out.

Spark partitions the work into *tiles* of bounded size: two blocks of rows and one shard of terms.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fundwatch.llm.arrays import sizes_to_offsets, concat_ranges
from fundwatch.relational import lookup

BLOCK_ROWS = 512
SHARD_POSTINGS = 16_384


@dataclass(frozen=True)
class TilingConfig:
    """Target rows per block and postings per block and shard. Affects the plan, not the results.

    A tile outputs a partial sum per row pair, so the postings target is at least the pair count.
    """

    block_rows: int = BLOCK_ROWS
    shard_postings: int = SHARD_POSTINGS


def compute_l1_distances(
    rows: DataFrame, postings: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``matrix, row, peer, distance`` for every ordered pair of distinct rows in a matrix.

    ``rows`` has ``matrix, row, baseline, n_postings`` and its matrix's ``n_terms``. ``postings``
    has ``matrix, row, term, value``. Identifiers must be strings and numbers must be integers,
    all non-null.
    """
    layout = _assign_blocks(rows, tiling)
    n_shards = col("n_shards")
    sharded_postings = lookup(
        postings, layout.drop("baseline", "n_terms"), ["matrix", "row"]
    ).withColumn("shard", pmod(xxhash64("term"), n_shards))
    # Replicate baselines to every shard so tiles also see rows with no postings in their shard.
    baseline_rows = layout.withColumnRenamed("baseline", "value").withColumn(
        "shard", explode(sequence(lit(0), n_shards - 1))
    )
    tile_entries = (
        sharded_postings.unionByName(baseline_rows, allowMissingColumns=True)
        .withColumn("met", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumns({"low": least("block", "met"), "high": greatest("block", "met")})
        .select(
            "matrix", "low", "high", "shard", "block", "row", "term", "value", "n_terms"
        )
    )
    partial_sums = tile_entries.groupBy("matrix", "low", "high", "shard").applyInArrow(
        _compute_tile_distances,
        "matrix string, row string, peer string, distance bigint",
    )
    return partial_sums.groupBy("matrix", "row", "peer").agg(
        F.sum("distance").alias("distance")
    )


def _assign_blocks(rows: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Add each row's ``block``, and its matrix's ``n_blocks`` and ``n_shards``."""
    block_counts = rows.groupBy("matrix").agg(
        ceil(count("*") / tiling.block_rows).alias("n_blocks")
    )
    assigned_rows = lookup(rows, block_counts, "matrix").withColumn(
        "block", pmod(xxhash64("row"), col("n_blocks"))
    )
    shard_size = greatest(lit(tiling.shard_postings), F.max("n_rows") * F.max("n_rows"))
    shard_counts = (
        assigned_rows.groupBy("matrix", "block")
        .agg(F.sum("n_postings").alias("size"), count("*").alias("n_rows"))
        .groupBy("matrix")
        .agg((floor(F.max("size") / shard_size) + 1).alias("n_shards"))
    )
    return lookup(assigned_rows.drop("n_postings"), shard_counts, "matrix")


@dataclass(frozen=True)
class _Block:
    """One block of rows in a tile, with postings sorted by row and then by value."""

    names: pa.Array
    baselines: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> "_Block":
        baseline_rows = entries.filter(entries["term"].is_null())
        postings = entries.filter(entries["term"].is_valid())
        names = baseline_rows["row"].combine_chunks()
        rows = pc.index_in(postings["row"], names).to_numpy()
        values = postings["value"].to_numpy()
        order = np.lexsort([values, rows])
        bounds = sizes_to_offsets(np.bincount(rows, minlength=len(names)))
        terms = postings["term"].to_numpy()[order]
        return cls(
            names,
            baseline_rows["value"].to_numpy(),
            bounds,
            rows[order],
            terms,
            values[order],
        )

    def postings_of(self, row: int) -> slice:
        return slice(self.bounds[row], self.bounds[row + 1])

    def against_baselines(self, peer_baselines: np.ndarray) -> np.ndarray:
        """Return the distance correction from each row's postings against each peer baseline."""
        corrections = np.empty((len(self.names), len(peer_baselines)), np.int64)
        for row, baseline in enumerate(self.baselines):
            values = self.values[self.postings_of(row)]
            prefix_sums = sizes_to_offsets(values)
            n_below = np.searchsorted(values, peer_baselines)
            distances = (
                prefix_sums[-1]
                - 2 * prefix_sums[n_below]
                + (2 * n_below - len(values)) * peer_baselines
            )
            corrections[row] = distances - len(values) * np.abs(
                baseline - peer_baselines
            )
        return corrections

    def on_shared_terms(self, peers: "_Block", n_terms: int) -> np.ndarray:
        """Return the remaining distance correction from shared terms for each (row, peer) pair."""
        term_order = np.argsort(peers.terms)
        term_offsets = sizes_to_offsets(np.bincount(peers.terms, minlength=n_terms))
        indexed_peers = peers.rows[term_order]
        indexed_values = peers.values[term_order]

        accumulators = np.zeros((len(self.names), len(peers.names)), np.int64)
        for row, baseline in enumerate(self.baselines):
            terms = self.terms[self.postings_of(row)]
            sizes = term_offsets[terms + 1] - term_offsets[terms]
            matches = concat_ranges(term_offsets[terms], sizes)
            row_values = np.repeat(self.values[self.postings_of(row)], sizes)
            peer_values = indexed_values[matches]
            peer_rows = indexed_peers[matches]
            peer_baselines = peers.baselines[peer_rows]
            already_counted = (
                np.abs(row_values - peer_baselines)
                + np.abs(baseline - peer_values)
                - np.abs(baseline - peer_baselines)
            )
            np.add.at(
                accumulators[row],
                peer_rows,
                np.abs(row_values - peer_values) - already_counted,
            )
        return accumulators


def _compute_tile_distances(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
    """Compute one shard's partial distances between two blocks, or within a single block."""
    matrix, low, high, shard = key
    terms = tile["term"].combine_chunks().dictionary_encode()
    entries = tile.select(["row", "value"]).append_column("term", terms.indices)
    block, peers = (
        _Block.of(entries.filter(pc.equal(tile["block"], block_id)))
        for block_id in (low, high)
    )

    distances = block.on_shared_terms(peers, len(terms.dictionary))
    distances += (
        block.against_baselines(peers.baselines)
        + peers.against_baselines(block.baselines).T
    )
    if shard.as_py() == 0:
        baseline_diffs = np.abs(np.subtract.outer(block.baselines, peers.baselines))
        distances += pc.max(tile["n_terms"]).as_py() * baseline_diffs

    pair_mask = np.ones(distances.shape, bool)
    row, peer = np.nonzero(np.triu(pair_mask, 1) if low == high else pair_mask)
    pair_names = block.names.take(row), peers.names.take(peer)
    return pa.table(
        {
            "matrix": pa.repeat(matrix, 2 * len(row)),
            "row": pa.concat_arrays(pair_names),
            "peer": pa.concat_arrays(pair_names[::-1]),
            "distance": np.tile(distances[row, peer], 2),
        }
    )
