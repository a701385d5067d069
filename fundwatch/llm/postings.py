"""Building and intersecting the posting lists of one positional index segment.

Word positions are numbered consecutively across a segment's documents. A segment has one row per
term with its sorted positions, plus a header row with the document ids and boundaries.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fundwatch.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    merge_ranges,
    concat_ranges,
    slice_by_budget,
)
from fundwatch.llm.words import NOT_ALPHANUMERIC, Words, split_words

INDEX_SCHEMA = (
    "segment bigint, term string, positions array<int>, doc_ids array<bigint>"
)
HEADER_TERM = ""

# Two integers are packed into one sort key as ``group << _POSITION_BITS | position``.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_POSITION = 1 << 31

_CANDIDATE_BATCH_SIZE = 500_000


def build_segment_rows(
    segment_id: int, doc_ids: pa.Array, texts: pa.Array
) -> pa.RecordBatch:
    """Build the header row and posting list rows for the given documents."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    positions_by_term = (
        np.sort(words.codes << _POSITION_BITS | np.arange(len(words.codes)))
        & _POSITION_MASK
    )
    positions = np.concatenate([words.bounds, positions_by_term]).astype(np.int32)
    sizes = np.concatenate([[len(words.bounds)], words.counts()])
    header_ids = to_list_array(doc_ids, np.array([0, len(doc_ids)]))
    return pa.record_batch(
        {
            "segment": np.full(len(sizes), segment_id),
            "term": pa.concat_arrays([pa.array([HEADER_TERM]), words.vocabulary]),
            "positions": to_list_array(positions, sizes_to_offsets(sizes)),
            "doc_ids": pa.concat_arrays(
                [header_ids, pa.nulls(len(sizes) - 1, header_ids.type)]
            ),
        }
    )


@dataclass(frozen=True)
class Phrases:
    """Word n-grams of test items, where phrase i is ``terms[first[i]:][:length[i]]``."""

    terms: np.ndarray
    item: np.ndarray
    first: np.ndarray
    length: np.ndarray

    @classmethod
    def sliding(cls, words: Words, window_size: int) -> "Phrases":
        """Build sliding windows of ``window_size`` words. Shorter non-empty items yield one."""
        sizes = np.diff(words.bounds)
        n_windows = np.where(sizes > 0, np.maximum(sizes - window_size + 1, 1), 0)
        item_ids = np.repeat(np.arange(len(sizes)), n_windows)
        starts = concat_ranges(words.bounds[:-1], n_windows)
        return cls(
            words.codes, item_ids, starts, np.minimum(sizes, window_size)[item_ids]
        )

    def term_at(self, phrase_ids: np.ndarray, offset: np.ndarray | int) -> np.ndarray:
        """Return the term at ``offset`` in each phrase, clamped to the phrase's last term."""
        return self.terms[
            self.first[phrase_ids] + np.minimum(offset, self.length[phrase_ids] - 1)
        ]


class Segment:
    """One segment's posting lists for the test terms, which are numbered from 0.

    ``rows`` has columns ``term_number, positions, doc_ids``. The header row's term number is
    ``n_terms``.
    """

    def __init__(self, rows: pa.Table, n_terms: int):
        rows = rows.sort_by("term_number")
        postings = rows["positions"].combine_chunks()
        term_ids = rows["term_number"].to_numpy()[:-1].astype(np.int64)
        sizes = postings.value_lengths().to_numpy()[:-1]

        self.doc_ids = rows["doc_ids"][-1].values
        self.doc_bounds = postings[-1].values.to_numpy().astype(np.int64)
        self._counts = np.zeros(n_terms, np.int64)
        self._counts[term_ids] = sizes
        self._list_starts = sizes_to_offsets(self._counts)
        keys = (
            np.repeat(term_ids, sizes) << _POSITION_BITS
            | postings[:-1].flatten().to_numpy()
        )
        self._keys = np.append(keys, n_terms << _POSITION_BITS)

    def passages(self, phrases: Phrases, slop: int) -> dict[str, np.ndarray]:
        """Find phrase matches and merge overlaps into ``item, exact, slot, start, end`` spans."""
        all_ids = np.arange(len(phrases.item))
        max_length = int(phrases.length.max())
        min_term_counts = np.full(len(all_ids), _NO_POSITION)
        for offset in range(max_length):
            np.minimum(
                min_term_counts,
                self._counts[phrases.term_at(all_ids, offset)],
                out=min_term_counts,
            )
        candidate_ids = all_ids[min_term_counts > 0]

        spans = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for chunk in slice_by_budget(
            min_term_counts[candidate_ids] * (slop + 1) + max_length,
            _CANDIDATE_BATCH_SIZE,
        ):
            phrase_ids, start = self._candidates(
                phrases, candidate_ids[chunk], max_length, slop
            )
            phrase_ids, start, end = self._in_order(
                phrases, phrase_ids, start, max_length, slop
            )
            group_keys = (
                2 * phrases.item[phrase_ids]
                + (end - start == phrases.length[phrase_ids])
            ) << _POSITION_BITS
            spans.append(merge_ranges(group_keys | start, group_keys | end))

        starts, ends = merge_ranges(*map(np.concatenate, zip(*spans)))
        item_ids, is_exact = np.divmod(starts >> _POSITION_BITS, 2)
        doc_idx = self._slot_of(starts & _POSITION_MASK)
        return {
            "item": item_ids,
            "exact": is_exact.astype(bool),
            "slot": doc_idx.astype(np.int32),
            "start": (starts & _POSITION_MASK) - self.doc_bounds[doc_idx],
            "end": (ends & _POSITION_MASK) - self.doc_bounds[doc_idx],
        }

    def _candidates(
        self, phrases: Phrases, phrase_ids: np.ndarray, max_length: int, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate phrase starts by intersecting shifted posting lists, rarest term first."""
        offsets = np.minimum(
            np.arange(max_length), phrases.length[phrase_ids, None] - 1
        )
        counts = self._counts[phrases.term_at(phrase_ids[:, None], offsets)]
        offsets = np.take_along_axis(offsets, np.argsort(counts, axis=1), axis=1)
        terms = phrases.term_at(phrase_ids[:, None], offsets)

        sizes = self._counts[terms[:, 0]]
        row_idx = np.repeat(np.arange(len(phrase_ids)), sizes)
        rarest_positions = (
            self._keys[concat_ranges(self._list_starts[terms[:, 0]], sizes)]
            & _POSITION_MASK
        )
        start = rarest_positions - offsets[row_idx, 0]
        for rank in range(1, max_length):
            expected_pos = start + offsets[row_idx, rank]
            within_slop = (
                self._next(terms[row_idx, rank], expected_pos - slop)
                <= expected_pos + slop
            )
            row_idx = row_idx[within_slop]
            start = start[within_slop]
        return (
            np.repeat(phrase_ids[row_idx], slop + 1),
            (start[:, None] - np.arange(slop + 1)).ravel(),
        )

    def _in_order(
        self,
        phrases: Phrases,
        phrase_ids: np.ndarray,
        start: np.ndarray,
        max_length: int,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidates that match in order within ``slop`` in one document, and their ends."""
        first_term_matches = self._next(phrases.term_at(phrase_ids, 0), start) == start
        phrase_ids = phrase_ids[first_term_matches]
        start = start[first_term_matches]
        length = phrases.length[phrase_ids]
        end = start + 1
        for offset in range(1, max_length):
            next_pos = self._next(phrases.term_at(phrase_ids, offset), end)
            end = np.where(offset < length, next_pos + 1, end)
        is_match = (end - start <= length + slop) & (
            end <= self.doc_bounds[self._slot_of(start) + 1]
        )
        return phrase_ids[is_match], start[is_match], end[is_match]

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position, or ``_NO_POSITION``."""
        base_keys = terms << _POSITION_BITS
        next_keys = self._keys[
            np.searchsorted(self._keys, base_keys + np.maximum(positions, 0))
        ]
        return np.minimum(next_keys - base_keys, _NO_POSITION)

    def _slot_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_bounds, positions, "right") - 1
