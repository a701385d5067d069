"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification.

Identical texts map to one *node*. Two nodes have an edge if they share an LSH bucket and their
exact similarity meets the threshold. Clusters are the connected components of that graph, and are
computed without materializing all pairs in a bucket:

1. Compare each bucket member with one pivot. This resolves a group of mutual near-duplicates of
   any size in linear time.
2. In buckets that still span several clusters, prune members that overlap too little with other
   clusters to meet the threshold. This eliminates buckets caused by common boilerplate.
3. Skip pairs whose combined unique content rules out a match. This separates pages generated from
   the same template, however close to the threshold they are.
4. Split the remaining members into blocks of bounded size, and compare only block pairs that can
   yield a new edge. Each comparison emits just enough edges to connect the matches it finds.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fundwatch.components import find_connected_components
from fundwatch.llm.arrays import (
    to_list_array,
    offsets_to_segment_ids,
    slice_by_budget,
    utf8_bytes,
)
from fundwatch.llm.batches import CHUNK_BYTES, map_chunks, apply_text_udf
from fundwatch.llm.corpus import document_key, select_id_and_text
from fundwatch.llm.prob_minhash import Shingles
from fundwatch.relational import broadcast_if_few_rows, lookup
from fundwatch.sources.folders import Scratch, materialize

BLOCK_BYTES = 2**19

_EDGE_SCHEMA = "high bigint, low bigint"
_MIN_BYTES_PER_TEXT = 2048
_TEXTS_PER_SKETCH = 1024
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LshConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    A pair with similarity s shares a bucket with probability 1 - (1 - s**rows)**bands. The
    defaults give 99.93% recall at 0.8, and miss one pair in 80 million at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows: int = 6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def share_needed_on_one_side(self) -> float:
        """The shared-shingle weight that at least one text in a near-duplicate pair must reach.

        With shared weights a and b, the pair's similarity is at most 1 / (1/a + 1/b - 1).
        """
        return 2 * self.threshold / (1 + self.threshold)

    def holds(self, shingles: Shingles, left_idx: int, right_idx: int) -> bool:
        """Return whether the exact similarity of two texts meets the threshold."""
        return (
            shingles.similarity(left_idx, right_idx)
            >= self.threshold - _ROUNDING_TOLERANCE
        )


def cluster_near_duplicates(
    docs: DataFrame, config: LshConfig = LshConfig(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's smallest id) and ``class_size`` for each row.

    Words are split on whitespace and are case-insensitive for A-Z; in Chinese and Japanese each
    character is a word. A text shorter than one shingle matches only texts with the same words.
    All null, empty and blank texts form one cluster. Duplicate rows each count toward the size. A
    cluster with only null ids has a null ``class_id``.
    """
    return _assign_clusters(docs, config, block_bytes).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(docs: DataFrame, config: LshConfig = LshConfig()) -> DataFrame:
    """Keep exactly one row with the smallest id from each cluster, preserving all columns.

    Duplicate rows are detected by key, and only those rows are shuffled for deduplication.
    """
    key_counts = (
        _assign_clusters(docs, config, BLOCK_BYTES).groupBy("key", "keeper").count()
    )
    surplus_keys = materialize(
        key_counts.filter("key <> keeper OR count > 1"), "surplus-keys"
    )
    duplicate_keys = broadcast_if_few_rows(
        surplus_keys.filter("key = keeper").select("key")
    )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    unique_docs = lookup(
        keyed_docs,
        broadcast_if_few_rows(surplus_keys.select("key")),
        "key",
        "left_anti",
    )
    deduplicated_docs = lookup(
        keyed_docs, duplicate_keys, "key", "left_semi"
    ).dropDuplicates(["key"])
    return unique_docs.union(deduplicated_docs).select("row.*")


def _assign_clusters(docs: DataFrame, config: LshConfig, block_bytes: int) -> DataFrame:
    """Return each row's cluster, its ``key`` and the cluster representative's key (``keeper``)."""

    def compute_band_keys(texts: pa.Array) -> pa.Array:
        keys = Shingles.of(texts, config.shingle_words).band_keys(
            config.bands, config.rows
        )
        return to_list_array(keys.ravel(), np.arange(len(texts) + 1) * config.bands)

    docs = select_id_and_text(docs).withColumn("node", xxhash64("text"))
    buckets = apply_text_udf(
        compute_band_keys, "array<bigint>", "text", max_rows=_TEXTS_PER_SKETCH
    )
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.save(
            docs.select(
                "doc_id", document_key().alias("key"), "node", buckets.alias("buckets")
            )
        )
        members = scratch.save(_find_candidate_buckets(sketches))
        candidate_nodes = broadcast_if_few_rows(
            scratch.save(members.select("node").distinct())
        )
        texts = lookup(
            docs.select("node", "text"), candidate_nodes, "node", "left_semi"
        )
        texts = scratch.save(texts.distinct())

        non_pivots = members.filter("node <> pivot")
        pivot_components = find_connected_components(
            _find_pivot_edges(non_pivots, texts, config), scratch
        )
        unresolved = scratch.save(
            _filter_multi_label_buckets(
                _assign_component_labels(non_pivots.drop("pivot"), pivot_components)
            )
        )
        candidates = scratch.save(_prune_candidates(unresolved, texts, config))
        block_components = find_connected_components(
            _find_block_edges(candidates, texts, config, block_bytes), scratch
        )

        labeled = scratch.save(
            _assign_component_labels(
                sketches.drop("buckets"), pivot_components, block_components
            )
        )
        clusters = labeled.groupBy("label").agg(
            F.min("doc_id").alias("class_id"),
            count("*").alias("class_size"),
            F.min(struct(isnull("doc_id"), "doc_id", "key"))["key"].alias("keeper"),
        )
        return materialize(
            lookup(labeled, clusters, "label").drop("node", "label"), "text-classes"
        )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``bucket, node, pivot`` for buckets with more than one node."""
    distinct_sketches = sketches.select("node", "buckets").distinct()
    members = distinct_sketches.select("node", explode("buckets").alias("bucket"))
    node_ranges = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    return lookup(members, node_ranges.filter("pivot < last").drop("last"), "bucket")


def _find_pivot_edges(
    non_pivots: DataFrame, texts: DataFrame, config: LshConfig
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(
                np.diff(utf8_bytes(batch[column])[1]) for column in ("text", "other")
            )
            for chunk in slice_by_budget(sizes, CHUNK_BYTES):
                pairs = batch[chunk]
                pair_texts = pa.concat_arrays([pairs["text"], pairs["other"]])
                shingles, n_pairs = Shingles.of(pair_texts, config.shingle_words), len(
                    pairs
                )
                is_match = [
                    config.holds(shingles, i, i + n_pairs) for i in range(n_pairs)
                ]
                yield pairs.select(["high", "low"]).filter(pa.array(is_match))

    pairs = non_pivots.select("node", "pivot").distinct().toDF("high", "low")
    pairs = lookup(pairs, texts.toDF("high", "text"), "high")
    return lookup(pairs, texts.toDF("low", "other"), "low").mapInArrow(
        verify_pairs, _EDGE_SCHEMA
    )


def _assign_component_labels(df: DataFrame, *component_maps: DataFrame) -> DataFrame:
    """Add ``label`` by resolving ``node`` through each component mapping in order."""
    df = df.withColumn("label", col("node"))
    for components in component_maps:
        joined = lookup(
            df, components.withColumnRenamed("high", "label"), "label", "left"
        )
        df = joined.withColumn("label", coalesce("low", "label")).drop("low")
    return df


def _filter_multi_label_buckets(members: DataFrame) -> DataFrame:
    return lookup(
        members, _find_multi_label_keys(members, "bucket"), "bucket", "left_semi"
    )


def _find_multi_label_keys(df: DataFrame, key: str) -> DataFrame:
    has_multiple_labels = (F.min("label") < F.max("label")).alias("mixed")
    return df.groupBy(key).agg(has_multiple_labels).filter("mixed").select(key)


def _prune_candidates(
    members: DataFrame, texts: DataFrame, config: LshConfig
) -> DataFrame:
    """Keep members with enough weight on shingles shared with other clusters, and add ``size``.

    Similarity is bounded above by either text's weight on the shared shingles. A member is
    flagged ``distant`` if its shared weight is too low to match any other ``distant`` member.
    """

    def explode_shingles(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            shingles = Shingles.of(chunk["text"], config.shingle_words)
            rows = chunk.select(["node", "label"]).take(
                offsets_to_segment_ids(shingles.bounds)
            )
            rows = rows.append_column(
                "shingle", pa.array(shingles.hashes.view(np.int64))
            )
            yield rows.append_column("weight", pa.array(shingles.weights))

    member_texts = members.select("node", "label").distinct().join(texts, "node")
    shingles = map_chunks(
        member_texts,
        explode_shingles,
        "node bigint, label bigint, shingle bigint, weight double",
    )
    eligible_nodes = (
        lookup(
            shingles,
            _find_multi_label_keys(shingles, "shingle"),
            "shingle",
            "left_semi",
        )
        .groupBy("node")
        .agg(F.sum("weight").alias("shared"))
        .filter(col("shared") >= config.threshold - 2 * _ROUNDING_TOLERANCE)
        .join(texts, "node")
        .select(
            "node",
            greatest(octet_length("text"), lit(_MIN_BYTES_PER_TEXT)).alias("size"),
            (
                col("shared")
                < config.share_needed_on_one_side - 2 * _ROUNDING_TOLERANCE
            ).alias("distant"),
        )
    )
    return lookup(members, eligible_nodes, "node")


def _find_block_edges(
    members: DataFrame, texts: DataFrame, config: LshConfig, block_bytes: int
) -> DataFrame:
    """Find edges between component labels by comparing blocks within each bucket."""

    def compare_block_pair(block_pair: pa.Table) -> pa.Table:
        return _compare_blocks(block_pair, config)

    comparisons = lookup(
        plan_block_comparisons(members, block_bytes), texts, "node"
    ).drop("node")
    return (
        comparisons.groupBy("bucket", "meeting")
        .applyInArrow(compare_block_pair, _EDGE_SCHEMA)
        .distinct()
    )


def plan_block_comparisons(
    members: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row for each bucket member and each block it must be compared with.

    A ``party`` is a group that needs no internal comparisons: one cluster, or all ``distant``
    members. A bucket's largest group fills the ``n_main`` blocks, which are not compared with each
    other. The rest fill the ``n_odd`` blocks, which are numbered first and compared with all blocks.
    """

    def count_blocks(size: Column) -> Column:
        return ceil(size / block_bytes)

    members = members.withColumn("party", when(~col("distant"), col("label")))
    layouts = (
        members.groupBy("bucket", "party")
        .agg(F.sum("size").alias("size"))
        .groupBy("bucket")
        .agg(
            F.max(struct("size", "party"))["party"].alias("main"),
            count_blocks(F.max("size")).alias("n_main"),
            count_blocks(F.sum("size") - F.max("size")).alias("n_odd"),
        )
        .filter("n_odd > 0")
    )
    n_other, n_main = col("n_odd"), col("n_main")
    in_main = col("party").eqNullSafe(col("main"))
    block = when(in_main, n_other + pmod("node", n_main)).otherwise(
        pmod("node", n_other)
    )
    last_target_block = when(in_main, n_other).otherwise(n_other + n_main) - 1
    return (
        lookup(members, layouts, "bucket")
        .withColumns(
            {"block": block, "met": explode(sequence(lit(0), last_target_block))}
        )
        .withColumn("meeting", sort_array(array("block", "met")))
        .select("bucket", "meeting", "block", "met", "label", "node")
    )


def _compare_blocks(members: pa.Table, config: LshConfig) -> pa.Table:
    """Compare two blocks, or one with itself. A pair is checked only in its first shared bucket."""
    members = members.sort_by("text")
    shingles = Shingles.of(members["text"].combine_chunks(), config.shingle_words)
    keys = shingles.band_keys(config.bands, config.rows)
    prior_keys = keys[:, : np.argmax(keys[0] == members["bucket"][0].as_py())]
    blocks = members["block"].to_numpy()
    target_blocks = members["met"].to_numpy()
    labels = members["label"].to_numpy().copy()

    edges = []
    for i in range(len(labels)):
        is_candidate = (blocks[:i] == target_blocks[i]) & (labels[:i] != labels[i])
        for j in np.flatnonzero(
            is_candidate & (prior_keys[:i] != prior_keys[i]).all(axis=1)
        ):
            if labels[i] != labels[j] and config.holds(shingles, i, j):
                low, high = sorted([labels[i], labels[j]])
                edges.append((high, low))
                labels[labels == high] = low
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["high", "low"])
