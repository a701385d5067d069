"""Convert reply trees into training conversations using only DataFrame operations.

A *message* is a row ``conv_id, message_id, parent_id, role, text, score``. Its *edge* is the same
row with a 64-bit hash, ``content``, in place of role and text. Root-to-leaf paths are enumerated by
pointer doubling, using self-joins of the edges, so a thread of depth d takes about log2(d)
iterations. Branches are ranked by score sums accumulated the same way, and only the selected ones
are expanded into full paths. Message texts stay out of these joins and are read for formatting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fundwatch.llm.chat_template import format_turns
from fundwatch.llm.corpus import sanitize_text
from fundwatch.llm.expressions import let
from fundwatch.relational import broadcast_if_few_rows, lookup, union_all
from fundwatch.sources.folders import Scratch, materialize

LOSS_ROLES = ("assistant",)
TREE_BYTES = 8 * 2**20

_MIN_BYTES_PER_MESSAGE = 8192


def format_reply_trees(
    messages: DataFrame,
    max_branches: int | None = 1,
    loss_roles: Sequence[str] = LOSS_ROLES,
) -> DataFrame:
    """Format the top ``max_branches`` root-to-leaf paths of each conversation (all if None).

    Returns ``conv_id, leaf_id, score, n_turns, formatted, loss_spans``. A path's score is the mean
    of its messages' scores, ignoring nulls; ties go to the smaller leaf id. ``loss_spans`` are the
    ranges of ``formatted``, in code points, that hold the texts of the ``loss_roles``.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    A message with a null or missing parent is a root. Rows with the same ``message_id`` are
    deduplicated deterministically, keeping the highest score. Messages with a null id, or in or
    below a reply cycle, are excluded. Other columns are ignored, and empty input returns no rows.
    """
    return format_paths(
        select_best_paths(build_reply_edges(messages), max_branches),
        messages,
        loss_roles,
    )


def format_logs(turns: DataFrame, loss_roles: Sequence[str] = LOSS_ROLES) -> DataFrame:
    """Format a log of ``conv_id, turn, role, text`` like ``format_reply_trees``.

    See ``build_log_edges`` for how turns are ordered.
    """
    return format_paths(select_best_paths(build_log_edges(turns)), turns, loss_roles)


def build_reply_edges(messages: DataFrame) -> DataFrame:
    """Return one edge per message, with a content hash in place of its role and text."""
    return messages.select(
        "conv_id", "message_id", "parent_id", "score", _content_hash()
    )


def build_log_edges(turns: DataFrame) -> DataFrame:
    """Build edges that make each log row a reply to the previous row.

    Every row is kept. Ties on turn are broken by role and then text, and only tied rows carry
    their text into the sort. A null turn, role or text sorts last.
    """
    keyed_turns = turns.select(struct("conv_id", "turn").alias("slot"), "role", "text")
    tied_keys = (
        keyed_turns.groupBy("slot").agg((count("*") > 1).alias("tied")).filter("tied")
    )
    tied_keys = broadcast_if_few_rows(materialize(tied_keys, "tied-turns"))
    sort_keys = lookup(keyed_turns, tied_keys, "slot", "left").select(
        "slot.*",
        when(col("tied"), struct("role", "text")).alias("wording"),
        _content_hash(),
    )
    sort_order = map(asc_nulls_last, ("turn", "wording.role", "wording.text"))
    window = Window.partitionBy("conv_id").orderBy(*sort_order)
    numbered = sort_keys.select(
        "conv_id", row_number().over(window).alias("message_id"), "content"
    )
    parent_id = when(col("message_id") > 1, col("message_id") - 1)
    return numbered.withColumns({"parent_id": parent_id, "score": lit(0.0)})


def select_best_paths(edges: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return ``conv_id, leaf_id, score, contents`` for the best paths, with contents root first."""
    with Scratch(edges.sparkSession) as scratch:
        nodes = scratch.save(_build_nodes(edges))
        parents = nodes.select(col("parent").alias("node")).distinct()
        leaves = nodes.join(parents, "node", "left_anti").select("node")
        if max_branches is not None:
            leaves = _select_best_leaves(nodes, leaves, max_branches, scratch)
        root_first = sort_array(collect_list(struct("height", "content")), asc=False)
        paths = (
            lookup(
                _expand_ancestors(nodes, leaves, scratch), nodes.drop("parent"), "node"
            )
            .groupBy(col("leaf.conv_id"), col("leaf.message_id").alias("leaf_id"))
            .agg(
                _round_score(avg("score")).alias("score"),
                root_first["content"].alias("contents"),
            )
        )
        return materialize(paths, "reply-paths")


def format_paths(
    paths: DataFrame,
    messages: DataFrame,
    loss_roles: Sequence[str] = LOSS_ROLES,
    tree_bytes: int = TREE_BYTES,
) -> DataFrame:
    """Format the result of ``select_best_paths`` using the original ``conv_id, role, text`` rows.

    Texts are grouped by tree and joined to its paths in one shuffle. Trees over ``tree_bytes`` are
    joined per message instead, which spreads them across tasks and only collects turns per path.
    Both strategies return the same rows. ``messages`` is re-read here, so it must not have changed.
    """
    tree_key = struct("conv_id").alias("tree")
    paths = paths.select(tree_key, "leaf_id", "score", "contents")
    turns = messages.select(tree_key, _content_hash(), _turn_struct().alias("turn"))
    size = F.sum(greatest(octet_length("turn.text"), lit(_MIN_BYTES_PER_MESSAGE)))
    large_trees = (
        turns.groupBy("tree").agg((size > tree_bytes).alias("large")).filter("large")
    )
    large_trees = broadcast_if_few_rows(
        materialize(large_trees.select("tree"), "large-trees")
    )

    paths_with_turns = union_all(
        join_turns(
            lookup(paths, large_trees, "tree", how),
            lookup(turns, large_trees, "tree", how),
        )
        for join_turns, how in (
            (_join_turns_by_tree, "left_anti"),
            (_join_turns_by_message, "left_semi"),
        )
    )
    return paths_with_turns.select(
        "tree.conv_id",
        "leaf_id",
        "score",
        inline(array(format_turns(col("turns"), loss_roles))),
    )


def _turn_struct() -> Column:
    role = coalesce(col("role").cast("string"), lit(""))
    return struct(role.alias("role"), sanitize_text().alias("text"))


def _content_hash() -> Column:
    return xxhash64(_turn_struct()).alias("content")


def _build_nodes(edges: DataFrame) -> DataFrame:
    """Deduplicate edges to one row per message, wrapping ids in structs for null-safe joins."""
    parent_id = (
        col("parent_id").cast(edges.schema["message_id"].dataType).alias("parent_id")
    )
    attributes = struct(
        col("score").cast("double").alias("score"), parent_id, "content"
    )
    return (
        edges.filter(col("message_id").isNotNull())
        .groupBy("conv_id", "message_id")
        .agg(F.max(attributes).alias("best"))
        .select(
            struct("conv_id", "message_id").alias("node"),
            struct("conv_id", col("best.parent_id").alias("message_id")).alias(
                "parent"
            ),
            "best.score",
            "best.content",
        )
    )


def _round_score(score: Column) -> Column:
    """Round a mean score so that floating-point summation order cannot decide a tie."""
    return F.round(score, 9)


def _select_best_leaves(
    nodes: DataFrame, leaves: DataFrame, max_branches: int, scratch: Scratch
) -> DataFrame:
    """Return the leaves of each tree's best paths. Trees within the limit keep all their leaves."""
    tree_key = struct("node.conv_id").alias("tree")
    leaves = leaves.select(tree_key, "node")
    trees_to_rank = (
        leaves.groupBy("tree")
        .count()
        .filter(col("count") > max_branches)
        .select("tree")
    )
    if trees_to_rank.isEmpty():
        return leaves.select("node")
    candidate_nodes = lookup(
        nodes.select(tree_key, "*"), trees_to_rank, "tree", "left_semi"
    )
    score = _round_score(try_divide("total", "n_scored"))
    rank_window = Window.partitionBy("tree").orderBy(
        score.desc_nulls_last(), "node.message_id"
    )
    top_leaves = (
        leaves.join(_sum_scores_to_root(candidate_nodes, scratch), "node")
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= max_branches)
    )
    return union_all(
        [top_leaves, lookup(leaves, trees_to_rank, "tree", "left_anti")]
    ).select("node")


def _sum_scores_to_root(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node, total, n_scored``, summing scores from each message to its root, if any.

    Each row covers a segment of a message's ancestor path, and ``above`` points to the next
    ancestor. Each iteration merges in that ancestor's segment, keeping at most one row per message.
    """
    columns = ("node", "above", "total", "n_scored")
    is_pending = isnotnull("above")
    initial = nodes.select(
        "node", "parent", zeroifnull("score"), isnotnull("score").cast("long")
    )
    segments = initial.toDF(*columns)
    prev_n_pending = None
    while True:
        next_segments = segments.toDF("above", "beyond", "more", "n_more")
        extended = lookup(
            segments.filter(is_pending), next_segments, "above", "left"
        ).select(
            "node",
            "beyond",
            col("total") + zeroifnull("more"),
            col("n_scored") + zeroifnull("n_more"),
        )
        segments = scratch.save(
            extended.toDF(*columns).union(segments.filter(~is_pending))
        )
        n_pending = segments.filter(is_pending).count()
        if n_pending in (0, prev_n_pending):
            return segments.filter(~is_pending).drop("above")
        prev_n_pending = n_pending


def _expand_ancestors(
    nodes: DataFrame, leaves: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``leaf, node, height`` for each message on a leaf-to-root path (height 0 at the leaf).

    A *jump* points from a message to its ancestor ``stride`` levels up. Each iteration uses one
    join to extend the paths and double the jumps. Path nodes without a jump are complete and are
    set aside, so later iterations only process deep threads. In a tree, some jumps pass the root
    and drop out in every iteration, so an unchanged jump count means that only cycles remain.
    """
    path_nodes = leaves.select(
        col("node").alias("origin"), "node", lit(0).alias("height")
    )
    parent_edges = nodes.select(
        col("node").alias("origin"), col("parent").alias("node")
    )
    jumps = scratch.save(
        lookup(parent_edges, nodes.select("node"), "node", "left_semi")
    )

    completed = []
    stride = 1
    prev_n_jumps = None
    is_path_node = col("height").isNotNull()
    while (n_jumps := jumps.count()) not in (0, prev_n_jumps):
        ancestors = jumps.select(
            col("origin").alias("node"), col("node").alias("ancestor")
        )
        joined = scratch.save(
            lookup(union_all([path_nodes, jumps]), ancestors, "node", "left")
        )
        completed.append(joined.filter(is_path_node & isnull("ancestor")))
        matched = joined.filter(isnotnull("ancestor"))
        advanced = matched.withColumns(
            {"node": col("ancestor"), "height": col("height") + stride}
        )
        path_nodes = matched.union(advanced).filter(is_path_node).drop("ancestor")
        jumps = advanced.filter(~is_path_node).select("origin", "node")
        stride, prev_n_jumps = 2 * stride, n_jumps
    if n_jumps == 0:
        completed.append(path_nodes)
    return union_all(completed).select(col("origin").alias("leaf"), "node", "height")


def _join_turns_by_tree(paths: DataFrame, said: DataFrame) -> DataFrame:
    """Replace each path's ``contents`` with ``turns``, looked up in a per-tree array of turns."""

    def resolve_turns(hashes: Column) -> Column:
        positions = transform(
            "contents", lambda content: array_position(hashes, content)
        )
        return transform(
            positions, lambda pos: element_at("stock", pos.cast("int"))["turn"]
        )

    tree_turns = said.groupBy("tree").agg(
        collect_list(struct("content", "turn")).alias("stock")
    )
    turns = let(col("stock.content"), resolve_turns)
    return paths.join(tree_turns, "tree").select(
        "tree", "leaf_id", "score", turns.alias("turns")
    )


def _join_turns_by_message(paths: DataFrame, said: DataFrame) -> DataFrame:
    """Replace each path's ``contents`` with ``turns``, joining on tree and content hash."""
    join_keys = ["tree", "content"]
    exploded = paths.select("*", posexplode("contents").alias("place", "content")).drop(
        "contents"
    )
    turns = sort_array(collect_list(struct("place", "turn")))["turn"]
    joined = lookup(exploded, said.dropDuplicates(join_keys), join_keys)
    return joined.groupBy("tree", "leaf_id", "score").agg(turns.alias("turns"))
