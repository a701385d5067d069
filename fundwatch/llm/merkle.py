"""Merkle tree document fingerprints, using only built-in Spark expressions.

Text is split into paragraphs at line breaks. Consecutive paragraphs form sections, and the sections
form the root. Sections use content-defined chunking: each ends at an empty line or after one in
eight paragraphs, selected by hash, so inserting a paragraph leaves the other sections unchanged.
A paragraph's leaves are its sentences, so edits can be located even in text without line breaks.

A *tree* is a struct of ``root`` and ``sections``. A section has a ``hash``, the index of its
``first`` paragraph and its ``paragraphs``. A paragraph has a ``hash`` and its ``sentences``, each
encoded as ``<SHA-256>:<length in code points>``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_position,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    posexplode,
    replace,
    rtrim,
    sha2,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from fundwatch.llm.corpus import select_id_and_text
from fundwatch.llm.expressions import let
from fundwatch.relational import lookup

# Hashes are hexadecimal, so one in eight sorts below this threshold.
_SECTION_BOUNDARY_THRESHOLD = "2"
_SENTENCE_ENDS = (". ", "! ", "? ", "。", "！", "？")


def build_merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree, treating null as empty. Roots match if and only if texts do."""
    paragraphs = transform(split(coalesce(text, lit("")), "\n"), _build_paragraph_node)
    return let(
        let(paragraphs, _build_sections),
        lambda sections: struct(
            _hash_node("document", sections["hash"]).alias("root"),
            sections.alias("sections"),
        ),
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the full text's ``tree`` per row, including duplicates and null ids.

    Null text is treated as empty. Other columns are ignored, and no shuffle is required.
    """
    return select_id_and_text(docs).select(
        "doc_id", build_merkle_tree(col("text")).alias("tree")
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the length-weighted Dice similarity of two trees' sentences, from 0 to 1.

    Repeated sentences count once, and sentence order is ignored.
    """
    left_leaves = _flatten_leaves(left)
    right_leaves = _flatten_leaves(right)
    total_weight = _sum_leaf_weights(array_distinct(left_leaves)) + _sum_leaf_weights(
        array_distinct(right_leaves)
    )
    similarity = (
        2 * _sum_leaf_weights(array_intersect(left_leaves, right_leaves)) / total_weight
    )
    return when(left["root"] == right["root"], 1.0).otherwise(similarity)


def find_first_edit(left: Column, right: Column) -> Column:
    """Return the zero-based ``paragraph`` and ``sentence`` indices of the first difference.

    Returns null if the texts are equal. Only the first differing branch at each level is traversed.
    """

    def locate_in_section(index: Column) -> Column:
        left_section = get(left["sections"], index)
        right_section = get(right["sections"], index)
        offset = _common_prefix_length(
            left_section["paragraphs"]["hash"], right_section["paragraphs"]["hash"]
        )
        leaves = (
            get(section["paragraphs"], offset)["sentences"]
            for section in (left_section, right_section)
        )
        return struct(
            (coalesce(left_section["first"], right_section["first"]) + offset).alias(
                "paragraph"
            ),
            _common_prefix_length(*leaves).alias("sentence"),
        )

    section_index = _common_prefix_length(
        left["sections"]["hash"], right["sections"]["hash"]
    )
    return when(left["root"] != right["root"], let(section_index, locate_in_section))


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two stored results of ``fingerprint_documents`` at paragraph level.

    Returns ``doc_id, change, paragraph`` for each paragraph that was ``removed`` (indexed in the
    old text) or ``added`` (indexed in the new). Moved paragraphs are not reported. Matching roots
    and then matching sections are filtered out first, so only differing branches are exploded. A
    document that is missing from one side or has a null id is reported as entirely removed or
    added. Duplicate rows count once.
    """

    def select_roots(trees: DataFrame) -> DataFrame:
        return trees.select("doc_id", col("tree.root").alias("hash"), "tree.sections")

    def explode_sections(roots: DataFrame) -> DataFrame:
        return roots.select("doc_id", inline("sections"))

    def explode_paragraphs(sections: DataFrame) -> DataFrame:
        indexed_hashes = posexplode("paragraphs.hash").alias("place", "hash")
        return sections.select("doc_id", "first", indexed_hashes)

    def anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
        join_keys = ["doc_id", "hash"]
        return lookup(left, right.select(join_keys).distinct(), join_keys, "left_anti")

    def diff_paragraphs(
        left: DataFrame, right: DataFrame, change_type: str
    ) -> DataFrame:
        changed_sections = anti_join(explode_sections(left), explode_sections(right))
        changed = anti_join(
            explode_paragraphs(changed_sections),
            explode_paragraphs(explode_sections(right)),
        )
        paragraph_index = (col("first") + col("place")).alias("paragraph")
        return changed.select(
            "doc_id", lit(change_type).alias("change"), paragraph_index
        )

    before = anti_join(select_roots(old), select_roots(new))
    after = anti_join(select_roots(new), select_roots(old))
    return (
        diff_paragraphs(before, after, "removed")
        .union(diff_paragraphs(after, before, "added"))
        .distinct()
    )


def _build_paragraph_node(text: Column) -> Column:
    def build_leaf(sentence: Column) -> Column:
        return concat_ws(":", _hash_node("sentence", sentence), length(sentence))

    def build_parent(leaves: Column) -> Column:
        return struct(
            _hash_node("paragraph", leaves).alias("hash"), leaves.alias("sentences")
        )

    return let(transform(_split_sentences(text), build_leaf), build_parent)


def _split_sentences(paragraph: Column) -> Column:
    """Split a paragraph into sentences. Newline is a safe delimiter, as paragraphs contain none."""
    for terminator in _SENTENCE_ENDS:
        paragraph = replace(paragraph, lit(terminator), lit(terminator + "\n"))
    return split(rtrim(paragraph, lit("\n")), "\n")


def _build_sections(paragraphs: Column) -> Column:
    def get_section_end(paragraph: Column, index: Column) -> Column:
        is_last = index == size(paragraphs) - 1
        is_empty = paragraph["sentences"][0].endswith(":0")
        return when(
            (paragraph["hash"] < _SECTION_BOUNDARY_THRESHOLD) | is_empty | is_last,
            index + 1,
        )

    def build_section(start: Column, end: Column) -> Column:
        children = F.slice(paragraphs, start + 1, end - start)
        section_hash = _hash_node("section", children["hash"]).alias("hash")
        return struct(section_hash, start.alias("first"), children.alias("paragraphs"))

    def split_at(ends: Column) -> Column:
        return transform(
            ends, lambda end, i: build_section(coalesce(get(ends, i - 1), lit(0)), end)
        )

    return let(
        F.filter(transform(paragraphs, get_section_end), lambda end: end.isNotNull()),
        split_at,
    )


def _hash_node(level: str, content: Column) -> Column:
    """Hash content with its level for domain separation, so text cannot forge an internal node."""
    return sha2(concat_ws(" ", lit(level), content), 256)


def _flatten_leaves(tree: Column) -> Column:
    return flatten(flatten(tree["sections"]["paragraphs"])["sentences"])


def _sum_leaf_weights(leaves: Column) -> Column:
    """Sum the sentence lengths, adding one per sentence so that empty lines also count."""
    return aggregate(
        leaves,
        lit(0).cast("long"),
        lambda total, leaf: total + substring_index(leaf, ":", -1).cast("long") + 1,
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the common prefix length of two unequal arrays, or 0 if either is null."""
    matches = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return coalesce(array_position(matches, False) - 1, lit(0)).cast("int")
