"""Prefix trie over conversation turns, with the token savings from prefix sharing.

Each distinct prefix of turns is a *node*, and the conversations that start with it are its
*members*. A model that keeps a node's KV cache, or trains on it once for all its members, does not
need to reprocess its text. The trie reports the tokens saved in each subtree, and its Euler tour
gives a processing order in which conversations with a common prefix are adjacent.

A prefix is identified by a 128-bit key: the XOR of its turn hashes, each of which includes the
turn's depth. XOR can be computed per segment and then combined, so a very long conversation is
split across many tasks. Texts are hashed map-side and are shuffled only to break ties.
"""

import hashlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    floor,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_count,
    sha2,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fundwatch.llm.batches import CHUNK_ROWS
from fundwatch.llm.corpus import sanitize_text
from fundwatch.llm.euler_tour import BLOCK_NODES, aggregate_subtrees
from fundwatch.relational import broadcast_if_few_rows, salted_lookup, union_all
from fundwatch.session import run_concurrently
from fundwatch.sources.folders import Scratch, materialize

TURNS_PER_SEGMENT = 4096

_PREFIX_KEY_COLUMNS = ["key_0", "key_1"]
_TURN_HASH_COLUMNS = ["own_0", "own_1"]
_SEGMENT_COLUMNS = ["conv_id", "stretch"]
_MIN_LONG = -(2**63)
_ID_BITS_PER_PIECE = 8


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as ``nodes`` and ``ends``, which maps each ``conv_id`` to its terminal ``node``.

    Each node has an id (``node``), ``depth``, smallest member (``conv_id``), member count
    (``n_convs``), token count of its last turn (``n_tokens``) and ``n_children``. ``parent`` and
    ``parent_conv_id`` are null for the root. ``n_leaves`` and ``saved_tokens`` are aggregated over
    the subtree, including the node itself, and each node saves ``(n_convs - 1) * n_tokens``. The
    subtree consists of the nodes whose ``enter`` is between this node's ``enter`` and ``exit``.
    """

    nodes: DataFrame
    ends: DataFrame

    def serving_order(self) -> DataFrame:
        """Return ``conv_id, position``, an ordering in which each node's members are contiguous."""
        positions = self.nodes.select("node", col("enter").alias("position"))
        return salted_lookup(self.ends, positions, ["node"], "conv_id").drop("node")

    def end_digests(self) -> DataFrame:
        """Return ``node, ends_sha256`` for each terminal node.

        The digest covers the comma-joined, ascending ids of the conversations that end there. Ids
        are concatenated in small chunks in parallel. Partial digests cannot be merged, so one task
        then streams a node's chunks through the hash without buffering them.
        """
        joined_ids = array_join(
            sort_array(collect_list("conv_id")).cast("array<string>"), ","
        )
        chunk_id = shiftright("conv_id", _ID_BITS_PER_PIECE).alias("piece")
        chunks = self.ends.groupBy("node", chunk_id).agg(joined_ids.alias("ids"))
        sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "piece")
        return sorted_chunks.mapInArrow(
            _compute_digests, "node bigint, ends_sha256 string"
        )


def count_words(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    count_tokens: Callable[[Column], Column] = count_words,
    turns_per_segment: int = TURNS_PER_SEGMENT,
    block_nodes: int = BLOCK_NODES,
) -> PrefixTrie:
    """Build a trie from ``conv_id, turn, role, text`` rows, interpreted as in ``number_turns``.

    Turns are equal if their role and full text match. ``conversations`` may supply additional
    ``conv_id`` values; those without turns end at the root. With no conversations the trie has no
    nodes, not even a root. ``turns_per_segment`` and ``block_nodes`` limit the work per task and do
    not affect the result.
    """
    spark = turns.sparkSession
    derived_columns = {
        hash_col: xxhash64(lit(hash_col), sha2("role", 256), sha2("text", 256))
        for hash_col in _TURN_HASH_COLUMNS
    }
    derived_columns["n_tokens"] = count_tokens(col("text")).cast("long")
    with Scratch(spark) as scratch:
        numbered_turns = scratch.save(
            number_turns(turns, derived_columns, scratch, turns_per_segment)
        )
        id_sources = (
            [numbered_turns]
            if conversations is None
            else [numbered_turns, conversations]
        )
        roots = union_all(df.select(col("conv_id").cast("long")) for df in id_sources)
        prefixes = scratch.save(
            union_all(
                [
                    _add_prefix_keys(numbered_turns, turns_per_segment),
                    roots.dropna().distinct(),
                ]
            ).fillna(0)
        )
        nodes = scratch.save(_build_distinct_nodes(prefixes))
        tables = run_concurrently(
            spark,
            lambda: materialize(
                _add_subtree_stats(nodes, scratch, block_nodes), "trie-nodes"
            ),
            lambda: materialize(_find_terminal_nodes(prefixes, nodes), "trie-ends"),
        )
    return PrefixTrie(*tables)


def number_turns(
    turns: DataFrame,
    derived_columns: Mapping[str, Column],
    scratch: Scratch,
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Return ``conv_id``, a 1-based ``depth`` and ``derived_columns`` computed from role and text.

    Rows are ordered by ``turn``, nulls first, with ties broken by role and text. A null role or
    text is treated as empty, duplicate rows are separate turns, and rows with a null ``conv_id``
    are dropped.

    Each segment of turn numbers is sorted independently and offset by the preceding row count. The
    lookup table holds only segments with an offset or a tie, so it is empty for most logs.
    """
    cleaned_turns = turns.filter("conv_id IS NOT NULL").select(
        col("conv_id").cast("long"),
        coalesce(floor(col("turn") / turns_per_segment), lit(_MIN_LONG)).alias(
            "stretch"
        ),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("conv_id").orderBy("stretch")
    )
    segment_adjustments = scratch.save(
        cleaned_turns.groupBy(*_SEGMENT_COLUMNS)
        .agg(
            count("*").alias("size"),
            (count_distinct("turn") < count("*")).alias("tied"),
        )
        .select(
            *_SEGMENT_COLUMNS, "tied", (cumulative_size - col("size")).alias("offset")
        )
        .filter("tied OR offset > 0")
    )
    projected = cleaned_turns.join(
        broadcast_if_few_rows(segment_adjustments), _SEGMENT_COLUMNS, "left"
    ).select(
        *_SEGMENT_COLUMNS,
        "offset",
        "turn",
        when(col("tied"), struct("role", "text")).alias("tie_break"),
        *(column.alias(name) for name, column in derived_columns.items()),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_SEGMENT_COLUMNS).orderBy("turn", "tie_break")
    )
    return projected.select(
        "conv_id", (zeroifnull("offset") + row_number).alias("depth"), *derived_columns
    )


def _add_prefix_keys(numbered_turns: DataFrame, turns_per_segment: int) -> DataFrame:
    """Hash each turn with its depth, and add the key of the prefix ending at that turn."""
    df = numbered_turns.withColumns(
        {hash_col: xxhash64(hash_col, "depth") for hash_col in _TURN_HASH_COLUMNS}
    )
    df = df.withColumn("stretch", floor(col("depth") / turns_per_segment))
    conversation_window = Window.partitionBy("conv_id").orderBy("stretch")
    preceding_window = conversation_window.rowsBetween(Window.unboundedPreceding, -1)
    segment_base_keys = (
        df.groupBy(*_SEGMENT_COLUMNS)
        .agg(
            *(
                bit_xor(hash_col).alias(key)
                for hash_col, key in zip(_TURN_HASH_COLUMNS, _PREFIX_KEY_COLUMNS)
            )
        )
        .withColumns(
            {key: bit_xor(key).over(preceding_window) for key in _PREFIX_KEY_COLUMNS}
        )
        .filter("stretch > 0")
    )
    segment_window = Window.partitionBy(*_SEGMENT_COLUMNS).orderBy("depth")
    prefix_keys = {
        key: zeroifnull(key).bitwiseXOR(bit_xor(hash_col).over(segment_window))
        for hash_col, key in zip(_TURN_HASH_COLUMNS, _PREFIX_KEY_COLUMNS)
    }
    return (
        df.join(segment_base_keys, _SEGMENT_COLUMNS, "left")
        .withColumns(prefix_keys)
        .drop("stretch")
    )


def _build_distinct_nodes(prefixes: DataFrame) -> DataFrame:
    """Deduplicate prefixes into trie nodes.

    Ids are assigned by smallest member and depth, so most of the Euler tour stays within blocks.
    """
    return (
        prefixes.groupBy(*_PREFIX_KEY_COLUMNS, *_TURN_HASH_COLUMNS, "depth", "n_tokens")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_convs"))
        .orderBy("conv_id", "depth")
        .withColumn("node", monotonically_increasing_id())
    )


def _add_subtree_stats(
    nodes: DataFrame, scratch: Scratch, block_nodes: int
) -> DataFrame:
    """Join nodes to their parents, and add subtree aggregates computed from the Euler tour."""
    parent_keys = {
        key: col(key).bitwiseXOR(col(hash_col))
        for hash_col, key in zip(_TURN_HASH_COLUMNS, _PREFIX_KEY_COLUMNS)
    }
    parents = nodes.select(*_PREFIX_KEY_COLUMNS, "node", "conv_id").toDF(
        *_PREFIX_KEY_COLUMNS, "parent", "parent_conv_id"
    )
    children = salted_lookup(
        nodes.filter("depth > 0").withColumns(parent_keys),
        parents,
        _PREFIX_KEY_COLUMNS,
        "conv_id",
    )
    tree = scratch.save(
        union_all([children, nodes.filter("depth = 0")]).drop(
            *_PREFIX_KEY_COLUMNS, *_TURN_HASH_COLUMNS
        )
    )

    savings = tree.withColumn("saved_tokens", (col("n_convs") - 1) * col("n_tokens"))
    return tree.join(
        aggregate_subtrees(savings, ["saved_tokens"], scratch, block_nodes), "node"
    )


def _find_terminal_nodes(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    terminal_keys = prefixes.groupBy("conv_id").agg(
        *(max_by(key, "depth").alias(key) for key in _PREFIX_KEY_COLUMNS)
    )
    return salted_lookup(
        terminal_keys,
        nodes.select(*_PREFIX_KEY_COLUMNS, "node"),
        _PREFIX_KEY_COLUMNS,
        "conv_id",
    ).drop(*_PREFIX_KEY_COLUMNS)


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple[int, str]]) -> str:
        digest = hashlib.sha256(next(chunks)[1].encode())
        for _, ids in chunks:
            digest.update(f",{ids}".encode())
        return digest.hexdigest()

    rows = (
        row for b in batches for row in zip(b["node"].to_pylist(), b["ids"].to_pylist())
    )
    digests = (
        (node, hash_chunks(chunks)) for node, chunks in groupby(rows, itemgetter(0))
    )
    for digest_batch in batched(digests, CHUNK_ROWS):
        yield pa.record_batch(list(zip(*digest_batch)), ["node", "ends_sha256"])
