import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from fundwatch.llm.merkle import (
    fingerprint_documents,
    find_first_edit,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from fundwatch.sources.folders import materialize
from tests.llm.support import make_documents, edge_case_documents, generate_text
from tests.support import collect_multiset, collect_by_key, get_physical_plan

LINES = [generate_text(seed, 5) for seed in range(200)]


def root_by_hand(text: str) -> str:
    def digest(*parts: str) -> str:
        return hashlib.sha256(" ".join(parts).encode()).hexdigest()

    sections = [[]]
    for paragraph in text.split("\n"):
        sentences = re.findall(r".*?(?:[.!?] |[。！？])|.+", paragraph) or [""]
        leaves = (
            f"{digest('sentence', sentence)}:{len(sentence)}" for sentence in sentences
        )
        sections[-1].append(digest("paragraph", *leaves))
        if sections[-1][-1][0] in "01" or not paragraph:
            sections.append([])
    return digest(
        "document", *(digest("section", *hashes) for hashes in sections if hashes)
    )


def test_root_hashes_match_reference_and_differ_for_distinct_texts(spark):
    texts = ["a\nb", "b\na", "a\nb\n", "a\n\nb", "a b", "\n", "\n".join(LINES * 100)]
    texts += ["a. b", "a. \nb", "a. ", "a.  b", "a. \rb", "一。二！", "a? b! c.d"]
    rows = [*enumerate(texts), *edge_case_documents()]
    trees = fingerprint_documents(make_documents(spark, rows))
    assert "Python" not in get_physical_plan(
        trees
    ) and "Exchange" not in get_physical_plan(trees)
    assert collect_multiset(trees, "doc_id", "tree.root") == Counter(
        (n, root_by_hand(t or "")) for n, t in rows
    )
    assert len(set(map(root_by_hand, texts))) == len(texts)


def test_tree_similarity_and_first_edit(spark):
    original = "\n".join(LINES)
    edited = "\n".join([*LINES[:150], "new", *LINES[151:]])
    pairs = [(original, original), ("aaa\nb", "aaa\nc"), ("a", "b"), (original, edited)]
    pairs += [("a\n", "a\n\nb"), (None, ""), ("aa. bb. c", "aa. bb. d")]
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(rows, "n int, a string, b string")
    trees = pairs_df.select(
        "n", *(build_merkle_tree(col(side)).alias(side) for side in "ab")
    )
    compared = trees.withColumns(
        {
            "like": tree_similarity(col("a"), col("b")),
            "edit": find_first_edit(col("a"), col("b")),
        }
    )
    assert collect_by_key(compared, "n", "like", "edit") == {
        0: (1.0, None),
        1: (pytest.approx(4 / 6), (1, 0)),
        2: (0.0, (0, 0)),
        3: (pytest.approx(0.997, abs=0.001), (150, 0)),
        4: (0.75, (2, 0)),
        5: (1.0, None),
        6: (pytest.approx(10 / 12), (0, 2)),
    }


def test_edits_are_located_and_change_only_their_own_section_hashes(spark):
    edited = ["inserted", *LINES[:120], "rewritten", *LINES[121:]]
    old_rows = [(1, "\n".join(LINES)), (2, "same"), (2, "same"), (3, "gone")]
    new_rows = [(1, "\n".join(edited)), (2, "same"), (None, "no id")]
    old_trees, new_trees = (
        materialize(fingerprint_documents(make_documents(spark, rows)), "trees")
        for rows in (old_rows, new_rows)
    )
    assert set(collect_multiset(locate_edits(old_trees, new_trees))) == {
        (1, "added", 0),
        (1, "added", 121),
        (1, "removed", 120),
        (3, "removed", 0),
        (None, "added", 0),
    }
    old_hashes, new_hashes = (
        set(trees.filter("doc_id = 1").select("tree.sections.hash").first()[0])
        for trees in (old_trees, new_trees)
    )
    assert len(old_hashes) > 15 and len(new_hashes - old_hashes) <= 4


def test_empty_input_produces_no_trees_or_edits(spark):
    trees = fingerprint_documents(make_documents(spark, []))
    assert trees.isEmpty() and locate_edits(trees, trees).isEmpty()
