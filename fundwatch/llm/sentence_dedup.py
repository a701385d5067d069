"""Deduplicate passages across a corpus using sliding windows (spans) of sentences.

A sentence ends at a line break, or at a word ending in a full stop, question mark or exclamation
mark (optionally followed by a closing quote or bracket). Spans are compared by their words,
ignoring whitespace and ASCII case; in Chinese and Japanese each character is a word. The join key
is a span's 64-bit hash and length, never its text.

A long passage may contain no complete span if its sentences are very long or it has no punctuation.
It can optionally be represented by a *minimizer*: its word n-gram with the smallest hash, as in
winnowing (Schleimer, Wilkerson and Aiken, 2003). Minimizers go through the same join as spans.
Because they are shorter than the passage, a few words may remain at either end of such a duplicate.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, make_valid_utf8, struct

from fundwatch.llm.arrays import (
    GOLDEN_GAMMA,
    merge_ranges,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    utf8_bytes,
)
from fundwatch.llm.batches import map_chunks
from fundwatch.llm.corpus import document_key, select_id_and_text, doc_order_key
from fundwatch.llm.words import UNSPACED_CLOSERS, WHITE_SPACE, Words, split_words
from fundwatch.relational import lookup
from fundwatch.sources.folders import Scratch, materialize

_SENTENCE_END_PATTERN = f"[.!?。！？][]\"'){UNSPACED_CLOSERS}]?$"

_RangeHasher = Callable[[np.ndarray, np.ndarray], np.ndarray]

_SPAN_SCHEMA = "key bigint, seniority bigint, span bigint, words int, again boolean, start int, end int"
_RESULT_SCHEMA = (
    "doc_id bigint, text string, removed_passages bigint, removed_chars bigint"
)


@dataclass(frozen=True)
class SpanConfig:
    """Length thresholds for treating repeated sentences as duplicates.

    A span is ``sentences`` consecutive sentences. It is extended to at least ``min_words`` so that
    a few short sentences do not match, and may end early at ``enough_words`` so that long ones do.

    Only whole sentences are removed unless ``passage_words`` is set. An exact duplicate of that
    many words is then always detected, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    passage_words: int | None = None

    def __post_init__(self):
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "A span needs a sentence, and 1 <= min_words <= enough_words"
            )
        if self.passage_words is not None and self.passage_words < self.stretch_words:
            raise ValueError("passage_words must be at least twice min_words")

    @property
    def stretch_words(self) -> int:
        """Minimizer length in words; always covers a whole sentence or ``min_words`` of one."""
        return 2 * self.min_words


def remove_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``removed_passages`` and ``removed_chars`` per row.

    The first occurrence of a span is the earliest one in the document with the smallest id. Every
    sentence covered by any other occurrence is removed, along with its trailing whitespace. If
    ``passage_words`` is set, sentence fragments with at least ``min_words`` covered by a duplicate
    minimizer are removed too. All other text is unchanged. Null ids sort last, and rows with the
    same id are never deduplicated against each other. Null texts stay null, and texts shorter than
    one span are returned as is.
    """
    keyed_docs = select_id_and_text(docs).select(
        document_key().alias("key"), doc_order_key().alias("seniority"), "text"
    )
    with Scratch(docs.sparkSession) as scratch:
        spans = scratch.save(
            map_chunks(
                keyed_docs,
                lambda batches: (_extract_spans(batch, config) for batch in batches),
                _SPAN_SCHEMA,
            )
        )
        duplicate_spans = (
            spans.groupBy("span", "words")
            .agg(F.min("seniority").alias("first"), count("*").alias("occurrences"))
            .filter("occurrences > 1")
        )
        removal_ranges = (
            lookup(spans, duplicate_spans, ["span", "words"])
            .filter("again OR seniority > first")
            .groupBy("key")
            .agg(collect_set(struct("start", "end")).alias("cuts"))
        )
        removal_ranges = materialize(removal_ranges, "repeated-spans")

    texts = docs.select(
        document_key().alias("key"),
        col("doc_id").cast("long"),
        make_valid_utf8(col("text").cast("string")).alias("text"),
    )
    texts_with_ranges = lookup(texts, removal_ranges, "key", "left").drop("key")
    return map_chunks(
        texts_with_ranges, lambda batches: map(_remove_ranges, batches), _RESULT_SCHEMA
    )


def _extract_spans(docs: pa.RecordBatch, config: SpanConfig) -> pa.RecordBatch:
    """Extract a batch's spans and their byte ranges, flagging repeats within the same document."""
    data, text_offsets = utf8_bytes(docs["text"])
    words = split_words(docs["text"], WHITE_SPACE, unspaced=True)
    sentence_offsets = _find_sentence_offsets(data, words)
    hash_ranges = _make_range_hasher(words.hashes())
    starts, ends = _find_minimal_spans(
        sentence_offsets, np.searchsorted(sentence_offsets, words.bounds), config
    )
    if config.passage_words:
        minimizers = _select_minimizers(
            _find_uncovered_passages(starts, ends, words.bounds, config),
            hash_ranges,
            config,
        )
        starts, ends = _sort_distinct_ranges((starts, ends), minimizers)
    doc_idx = np.searchsorted(words.bounds, starts, "right") - 1

    hashes = hash_ranges(starts, ends)
    n_words = ends - starts
    is_repeat = np.ones(len(doc_idx), bool)
    is_repeat[np.unique(hashes ^ mix64(doc_idx), return_index=True)[1]] = False
    starts, ends = _trim_sentence_fragments(starts, ends, sentence_offsets, config)
    next_word_offsets = np.minimum(
        np.append(words.starts, len(data))[ends], text_offsets[doc_idx + 1]
    )
    return pa.record_batch(
        {
            "key": docs["key"].take(doc_idx),
            "seniority": docs["seniority"].take(doc_idx),
            "span": hashes.view(np.int64),
            "words": n_words.astype(np.int32),
            "again": is_repeat,
            "start": (words.starts[starts] - text_offsets[doc_idx]).astype(np.int32),
            "end": (next_word_offsets - text_offsets[doc_idx]).astype(np.int32),
        }
    )


def _find_sentence_offsets(data: np.ndarray, words: Words) -> np.ndarray:
    """Return the word offsets of the sentence boundaries in a batch."""
    is_sentence_end = np.asarray(
        pc.match_substring_regex(words.vocabulary, _SENTENCE_END_PATTERN)
    )
    is_sentence_start = np.append(True, is_sentence_end[words.codes])
    is_sentence_start[
        np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    ] = True
    is_sentence_start[words.bounds] = True
    return np.flatnonzero(is_sentence_start)


def _find_minimal_spans(
    sentence_offsets: np.ndarray, doc_offsets: np.ndarray, config: SpanConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Find the shortest span starting at each sentence and the shortest span ending at it.

    Both are needed to cover a duplicate passage from its first sentence to its last. Returns start
    and end word offsets in text order.
    """
    doc_idx = offsets_to_segment_ids(doc_offsets)
    sentence_idx = np.arange(len(doc_idx))

    def find_ends(n_words: int) -> np.ndarray:
        return np.searchsorted(sentence_offsets, sentence_offsets[:-1] + n_words)

    def find_starts(n_words: int) -> np.ndarray:
        return (
            np.searchsorted(sentence_offsets, sentence_offsets[1:] - n_words, "right")
            - 1
        )

    min_words = config.min_words
    enough_words = config.enough_words
    ends = np.clip(
        sentence_idx + config.sentences, find_ends(min_words), find_ends(enough_words)
    )
    starts = np.clip(
        sentence_idx + 1 - config.sentences,
        find_starts(enough_words),
        find_starts(min_words),
    )
    fits_forward = ends <= doc_offsets[doc_idx + 1]
    fits_backward = starts >= doc_offsets[doc_idx]
    starts, ends = _sort_distinct_ranges(
        (sentence_idx[fits_forward], ends[fits_forward]),
        (starts[fits_backward], sentence_idx[fits_backward] + 1),
    )
    return sentence_offsets[starts], sentence_offsets[ends]


def _find_uncovered_passages(
    span_starts: np.ndarray,
    span_ends: np.ndarray,
    doc_offsets: np.ndarray,
    config: SpanConfig,
) -> np.ndarray:
    """Return the start word offsets of all passages that do not strictly contain a span.

    Spans touching a passage's edge do not count, as another text may have no sentence break there.
    """
    starts = concat_ranges(
        doc_offsets[:-1], np.maximum(np.diff(doc_offsets) - config.passage_words + 1, 0)
    )
    next_end = np.full(doc_offsets[-1] + 1, doc_offsets[-1])
    np.minimum.at(next_end, span_starts, span_ends)
    next_end = np.minimum.accumulate(next_end[::-1])[::-1]
    return starts[next_end[starts + 1] >= starts + config.passage_words]


def _select_minimizers(
    passage_starts: np.ndarray, hash_ranges: _RangeHasher, config: SpanConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select the n-gram with the smallest hash per passage. Adjacent passages usually share it."""
    if not len(passage_starts):
        return passage_starts, passage_starts
    n_candidates = config.passage_words - config.stretch_words + 1
    range_starts, range_ends = merge_ranges(
        passage_starts, passage_starts + n_candidates
    )
    candidates = concat_ranges(range_starts, range_ends - range_starts)
    hashes = hash_ranges(candidates, candidates + config.stretch_words)
    offsets = sliding_window_view(hashes, n_candidates).argmin(axis=1)
    starts = passage_starts + offsets[np.searchsorted(candidates, passage_starts)]
    return starts, starts + config.stretch_words


def _sort_distinct_ranges(
    *groups: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ranges across all groups, sorted by start and then end."""
    packed = np.sort(np.concatenate([starts << 32 | ends for starts, ends in groups]))
    return np.divmod(packed[np.diff(packed, prepend=-1) > 0], 1 << 32)


def _trim_sentence_fragments(
    starts: np.ndarray,
    ends: np.ndarray,
    sentence_offsets: np.ndarray,
    config: SpanConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Trim sentence fragments shorter than ``min_words`` from both ends of each range."""
    aligned_starts = sentence_offsets[np.searchsorted(sentence_offsets, starts)]
    aligned_ends = sentence_offsets[
        np.searchsorted(sentence_offsets, ends, "right") - 1
    ]
    return (
        np.where(aligned_starts - starts < config.min_words, aligned_starts, starts),
        np.where(ends - aligned_ends < config.min_words, aligned_ends, ends),
    )


def _make_range_hasher(hashes: np.ndarray) -> _RangeHasher:
    """Return a polynomial hash function for word ranges, using prefix sums modulo 2**64."""
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
    powers = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA))
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    inverse_powers = np.cumprod(np.full(len(hashes), inverse))
    return lambda starts, ends: mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def _remove_ranges(docs: pa.RecordBatch) -> pa.RecordBatch:
    texts = docs["text"].to_pylist()
    removed_passages, removed_chars = np.zeros((2, len(texts)), np.int64)
    for row in np.flatnonzero(docs["cuts"].is_valid()):
        ranges = (offsets.to_numpy() for offsets in docs["cuts"][row].values.flatten())
        starts, ends = merge_ranges(*ranges)
        data = texts[row].encode()
        cleaned_text = b"".join(
            data[a:b] for a, b in zip([0, *ends], [*starts, len(data)])
        ).decode()
        removed_passages[row] = 1 + np.count_nonzero(starts[1:] > ends[:-1])
        removed_chars[row] = len(texts[row]) - len(cleaned_text)
        texts[row] = cleaned_text
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "text": pa.array(texts, pa.string()),
            "removed_passages": removed_passages,
            "removed_chars": removed_chars,
        }
    )
