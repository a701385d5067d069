"""Detect benchmark contamination in a training corpus using a positional inverted index.

The index is partitioned by document into segments of bounded size. Building it requires no shuffle,
and postings for very frequent terms are spread across all segments, which avoids skew. A search
shuffles only the postings of the benchmark's terms and intersects them within each segment.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fundwatch.llm.batches import map_chunks
from fundwatch.llm.corpus import document_key, select_id_and_text, sanitize_text
from fundwatch.llm.postings import (
    HEADER_TERM,
    INDEX_SCHEMA,
    Phrases,
    Segment,
    build_segment_rows,
)
from fundwatch.llm.words import NOT_ALPHANUMERIC, split_words
from fundwatch.relational import broadcast_if_few_rows, lookup, union_all
from fundwatch.sources.folders import Scratch, materialize

WINDOW_WORDS = 10
SLOP = 2
SEGMENT_BYTES = 8 * 2**20
BLOCK_BYTES = 8 * 2**20

_SEGMENT_ROWS = 2**17
_PASSAGE_SCHEMA = (
    "segment bigint, doc_id bigint, item_id string, exact boolean, slot int, "
    "start bigint, end bigint"
)


def build_inverted_index(
    docs: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build postings for every word of every document. Materialize once to reuse across searches.

    Each row of ``docs`` is identified by its ``segment`` and ``slot``, regardless of its ID.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, batch in enumerate(batches, first_segment_id):
            yield build_segment_rows(segment_id, batch["doc_id"], batch["text"])

    return map_chunks(
        select_id_and_text(docs),
        build_segments,
        INDEX_SCHEMA,
        segment_bytes,
        _SEGMENT_ROWS,
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``segment, slot, doc_id, n_words`` for every document in a materialized index."""
    doc_lengths = transform(
        "doc_ids",
        lambda doc_id, slot: struct(
            slot.alias("slot"),
            doc_id.alias("doc_id"),
            (get("positions", slot + 1) - get("positions", slot))
            .cast("long")
            .alias("n_words"),
        ),
    )
    return index.filter(col("term") == HEADER_TERM).select(
        "segment", inline(doc_lengths)
    )


def find_passages(
    index: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = SLOP,
    block_bytes: int = BLOCK_BYTES,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Find occurrences of benchmark ``items`` (``item_id, text``) in a materialized index.

    Each sliding window of ``window`` words in an item is a phrase. A shorter item is one phrase,
    and an item with no words has none. A phrase matches exactly, or by proximity if its words occur
    in order with 1 to ``slop`` intervening words. Overlapping matches of the same item and match
    type are merged into one row: ``segment, slot, doc_id, item_id`` (as a string), ``exact``, and
    the word positions ``start`` and ``end`` (exclusive).

    Items are sent to the tasks in blocks of about ``block_bytes``, with one pass per block.
    Each block's matches are written before the next is collected, so only one block is in memory.
    Matches are written to ``scratch`` if provided, and otherwise remain in the shared folder.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    items = items.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = max(1, ceil((total_bytes or 0) / block_bytes))
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    save = scratch.save if scratch else partial(materialize, label="passages")
    return union_all(
        save(
            _search_block(
                index, items.filter(block_id == block).toArrow(), window, slop
            )
        )
        for block in range(n_blocks)
    )


def measure_contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = SLOP
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, nearby_item_ids`` for each row of ``docs``.

    ``n_hit`` counts the words covered by exact matches, and ``item_ids`` lists the matching items,
    sorted as strings. ``nearby_item_ids`` lists items that match by proximity only. Null text has
    no words. Duplicate items count once; items with a null ID add to ``n_hit`` but are not listed.
    """
    with Scratch(docs.sparkSession) as scratch:
        index = scratch.save(build_inverted_index(docs))
        hits = _aggregate_document_hits(
            find_passages(index, items, window, slop, scratch=scratch)
        )
        empty_array = array().cast("array<string>")
        report = (
            get_indexed_documents(index)
            .join(hits, ["segment", "slot"], "left")
            .select(
                "doc_id",
                "n_words",
                zeroifnull("n_hit").alias("n_hit"),
                coalesce("item_ids", empty_array).alias("item_ids"),
                coalesce(array_except("matched", "item_ids"), empty_array).alias(
                    "nearby_item_ids"
                ),
            )
        )
        return materialize(report, "contamination")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows of ``docs`` that contain an exact phrase from any item, preserving all columns."""
    report = measure_contamination(
        docs.select(document_key().alias("doc_id"), "text"), items, window, 0
    )
    contaminated_keys = (
        report.filter("n_hit > 0").select(col("doc_id").alias("key")).distinct()
    )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return lookup(
        keyed_docs, broadcast_if_few_rows(contaminated_keys), "key", "left_anti"
    ).select("row.*")


def _search_block(
    index: DataFrame, items: pa.Table, window: int, slop: int
) -> DataFrame:
    item_ids = items["item_id"].combine_chunks()
    words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
    phrases = Phrases.sliding(words, window)
    n_terms = len(words.vocabulary)
    if not n_terms:
        return index.sparkSession.createDataFrame([], _PASSAGE_SCHEMA)

    def search_segment(rows: pa.Table) -> pa.Table:
        segment = Segment(rows, n_terms)
        matches = segment.passages(phrases, slop)
        id_columns = {
            "segment": pa.repeat(rows["segment"][0], len(matches["slot"])),
            "doc_id": segment.doc_ids.take(matches["slot"]),
            "item_id": item_ids.take(matches.pop("item")),
        }
        return pa.table(id_columns | matches)

    terms = pa.table(
        {
            "term": pa.concat_arrays([words.vocabulary, pa.array([HEADER_TERM])]),
            "term_number": np.arange(n_terms + 1, dtype=np.int32),
        }
    )
    postings = index.join(broadcast(index.sparkSession.createDataFrame(terms)), "term")
    return (
        postings.drop("term")
        .groupBy("segment")
        .applyInArrow(search_segment, _PASSAGE_SCHEMA)
    )


def _aggregate_document_hits(passages: DataFrame) -> DataFrame:
    """Count distinct word positions in exact matches and collect item IDs for each document."""
    doc_window = Window.partitionBy("segment", "slot").orderBy("start", "end")
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    uncovered_start = greatest(
        "start", F.max(when(col("exact"), col("end"))).over(preceding_rows)
    )
    return (
        passages.withColumn("added", greatest(col("end") - uncovered_start, lit(0)))
        .groupBy("segment", "slot")
        .agg(
            F.sum(when(col("exact"), col("added"))).alias("n_hit"),
            sort_array(collect_set(when(col("exact"), col("item_id")))).alias(
                "item_ids"
            ),
            sort_array(collect_set("item_id")).alias("matched"),
        )
    )
