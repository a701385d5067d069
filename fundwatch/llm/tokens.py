"""Encode documents as pieces of token ids using a pretrained ``tokenizers`` vocabulary."""

from collections.abc import Iterator
from itertools import batched
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fundwatch.llm.arrays import sizes_to_offsets, concat_ranges, utf8_bytes
from fundwatch.llm.batches import map_chunks
from fundwatch.llm.corpus import select_id_and_text
from fundwatch.llm.words import WHITE_SPACE, split_words

SEQUENCE_TOKENS = 2048
END_ID = 0

_ID = np.dtype("<u4")
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})

_CHUNK_BYTES = 4 * 2**20
_MAX_CACHE_BYTES = 64 * 2**20
_WORDS_PER_CALL = 500
_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PROBE_TEXT = (
    " It's 2024,\tÉTÉ  in Köln...\r\nStraße, (x+y)=Z! 你好 é A.B,c Word word. "
)


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``max_tokens``.

    Returns ``doc_id, piece`` (0-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text produces only ``end_id``.
    The tokenizer file is read on the driver and broadcast, so executors do not need access to it.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    # Workers reuse their copy of a broadcast across tasks, so its list caches the encoded words.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (Path(tokenizer_path).read_bytes(), [])
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (definition, word_cache), encoder = broadcast_state.value, None
        for batch in batches:
            encoder = encoder or Encoder(Tokenizer.from_buffer(definition), word_cache)
            ids, offsets = encoder.encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield _pieces(
                batch["doc_id"], terminated_ids, np.diff(offsets) + 1, max_tokens
            )

    return map_chunks(
        select_id_and_text(docs), tokenize_batches, _PIECE_SCHEMA, _CHUNK_BYTES
    )


class Encoder:
    """A tokenizer wrapper with a fast path. Returns the same ids, without adding special tokens.

    A lowercasing tokenizer with an end-of-word suffix encodes a word independently of its position
    and any trailing punctuation. In that case each distinct word is encoded once, and Latin-letter
    words go directly to the BPE merges. Probe texts detect whether a tokenizer qualifies; other
    tokenizers fall back to encoding full texts.
    """

    def __init__(
        self, tokenizer: Tokenizer, word_cache: list[pa.RecordBatch] | None = None
    ):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._known = [] if word_cache is None else word_cache
        self.by_word = False
        if word_suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._merges = Tokenizer(tokenizer.model)
            self._merges.pre_tokenizer = ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            vocabulary = tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(word_suffix)
                ]
            ] = 1
            added_token_chars = "".join(
                map(str, tokenizer.get_added_tokens_decoder().values())
            )
            self._marks = bytes(
                ord(mark) for mark in punctuation if mark not in added_token_chars
            )
            probe = pa.array(
                [_PROBE_TEXT, *(f"a{mark}{mark}s" for mark in punctuation)]
            )
            self.by_word = np.array_equal(
                self._word_by_word(probe)[0], self._whole(probe)[0]
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text."""
        return self._word_by_word(texts) if self.by_word else self._whole(texts)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _unpack_ids(self._one_by_one(texts))

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, WHITE_SPACE, lower=False, detached=self._marks)
        lowercased = pc.utf8_lower(words.vocabulary)
        normalized = pc.if_else(
            _is_latin(words.vocabulary), lowercased, words.vocabulary
        )
        entries = self._entries(normalized.unique())
        encoded = (
            entries["ids"]
            .take(pc.index_in(normalized, entries["word"]))
            .combine_chunks()
        )
        ids, offsets = _unpack_ids(encoded.take(words.codes))
        return ids, offsets[words.bounds]

    def _entries(self, words: pa.Array) -> pa.Table:
        """Return ``word, ids`` for distinct words, encoding and caching any cache misses."""
        if sum(batch.nbytes for batch in self._known) > _MAX_CACHE_BYTES:
            self._known.clear()
        cache = pa.Table.from_batches(self._known, _WORD_CACHE_SCHEMA)
        hits = cache.filter(pc.is_in(cache["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"].combine_chunks())))
        latin = misses.filter(_is_latin(misses))
        non_latin = misses.filter(pc.invert(_is_latin(misses)))
        new_entries = [
            pa.record_batch([subset, encode(subset)], schema=_WORD_CACHE_SCHEMA)
            for subset, encode in ((latin, self._merged), (non_latin, self._one_by_one))
            if len(subset)
        ]
        self._known.extend(new_entries)
        return pa.Table.from_batches(
            [*hits.to_batches(), *new_entries], _WORD_CACHE_SCHEMA
        )

    def _merged(self, words: pa.Array) -> pa.BinaryArray:
        batches = (
            [list(chunk)] for chunk in batched(words.to_pylist(), _WORDS_PER_CALL)
        )
        encodings = (
            self._merges.encode_batch_fast(batch, is_pretokenized=True)[0]
            for batch in batches
        )
        ids = np.concatenate([np.array(encoding.ids, _ID) for encoding in encodings])
        return _pack_ids(ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1))

    def _one_by_one(self, texts: pa.Array) -> pa.BinaryArray:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, _ID).tobytes() for encoding in encodings],
            pa.binary(),
        )


def _is_latin(words: pa.Array) -> pa.BooleanArray:
    return pc.match_substring_regex(words, _LATIN_WORD)


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    byte_offsets = pa.array(offsets * _ID.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(ids)]
    )


def _unpack_ids(encoded: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = utf8_bytes(encoded)
    return data.view(_ID), byte_offsets // _ID.itemsize


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-sizes // max_tokens)
    doc_idx = np.repeat(np.arange(len(sizes)), n_pieces)
    piece_idx = concat_ranges(np.zeros_like(sizes), n_pieces)
    lengths = np.minimum(sizes[doc_idx] - piece_idx * max_tokens, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_tokens,
            "length": lengths,
            "ids": _pack_ids(ids, sizes_to_offsets(lengths)),
        }
    )
