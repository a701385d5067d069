"""Encode texts as token blocks, so that multi-pass algorithms only tokenize them once.

A text's tokens are its whitespace-separated words, with A-Z lowercased, followed by an end token.
A *block* is a row holding about a megabyte of complete texts. It dictionary-encodes its tokens,
with code 0 for the end token, and maps each code to a model symbol. Codes follow the model's order,
most frequent word first, so the most accessed entries stay close together in the CPU cache.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from fundwatch.llm.arrays import sizes_to_offsets, to_list_array, mix64, utf8_bytes
from fundwatch.llm.batches import map_chunks
from fundwatch.llm.corpus import select_id_and_text
from fundwatch.llm.hidden_markov import END
from fundwatch.llm.words import WHITE_SPACE, hash_words, split_words

END_TOKEN = ""
WORD_CLASSES = 4096
BUCKETS = 512
OWN_BUCKETS = BUCKETS // 2

_SUFFIX_BYTES = 4
_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, sizes binary, codes binary, symbols binary, buckets binary, "
    "unlisted array<string>"
)


@dataclass(frozen=True)
class Block:
    """Dictionary-encoded texts: ``codes`` is the token stream and ``bounds`` the text offsets.

    A code's *symbol* is its token's index in the vocabulary used to build the block. For
    out-of-vocabulary (``unlisted``) tokens it is the vocabulary size plus their suffix class. The
    first ``OWN_BUCKETS`` tokens each get a dedicated *bucket*; the rest hash into shared buckets.
    """

    bounds: np.ndarray
    codes: np.ndarray
    symbols: np.ndarray
    buckets: np.ndarray
    unlisted: pa.Array

    @classmethod
    def of(cls, row: pa.RecordBatch) -> "Block":
        """Deserialize a block from a single-row batch."""
        sizes, codes, symbols, buckets = (
            row[name][0].as_buffer()
            for name in ("sizes", "codes", "symbols", "buckets")
        )
        symbols = np.frombuffer(symbols, np.int32)
        return cls(
            sizes_to_offsets(np.frombuffer(sizes, np.int64)),
            np.frombuffer(codes, np.min_scalar_type(len(symbols))).astype(np.int64),
            symbols,
            np.frombuffer(buckets, np.int16).astype(np.int64),
            row["unlisted"][0].values,
        )


def build_token_blocks(
    docs: DataFrame, ranked_tokens: pa.Array, vocab_size: int | None = None
) -> DataFrame:
    """Encode all texts as blocks, each with a unique ``block`` id.

    ``ranked_tokens`` holds ``END_TOKEN`` followed by words in descending frequency. The first
    ``vocab_size`` entries (all by default) form the vocabulary.
    """
    blocks = map_chunks(
        select_id_and_text(docs),
        make_block_encoder(ranked_tokens, vocab_size),
        _BLOCK_SCHEMA,
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def make_block_encoder(
    ranked_tokens: pa.Array, vocab_size: int | None = None
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a per-partition function that encodes batches of ``doc_id, text`` as blocks."""
    token_lookup, vocab_size = _TokenLookup(ranked_tokens), vocab_size or len(
        ranked_tokens
    )
    return lambda batches: (
        _encode_block(batch, token_lookup, vocab_size) for batch in batches
    )


class _TokenLookup:
    """A token lookup table, sorted by hash once to avoid rehashing it for every block."""

    def __init__(self, tokens: pa.Array):
        self.tokens = tokens
        self._hashes, self._places = np.unique(hash_words(tokens), return_index=True)

    def places(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each word's index in ``tokens``, or -1 if it is not found."""
        # Searching for sorted keys is several times faster than searching in random order.
        order = np.argsort(hashes)
        candidates = np.empty(len(hashes), np.int64)
        candidates[order] = self._places[
            np.searchsorted(self._hashes[:-1], hashes[order])
        ]
        return np.where(pc.equal(self.tokens.take(candidates), words), candidates, -1)


def _encode_block(
    docs: pa.RecordBatch, token_lookup: _TokenLookup, vocab_size: int
) -> pa.RecordBatch:
    words = split_words(docs["text"], WHITE_SPACE)
    hashes = hash_words(words.vocabulary)
    symbols = token_lookup.places(words.vocabulary, hashes).astype(np.int32)
    shared_buckets = OWN_BUCKETS + (hashes % (BUCKETS - OWN_BUCKETS)).astype(np.int32)
    buckets = np.where(
        (symbols < 0) | (symbols >= OWN_BUCKETS), shared_buckets, symbols
    )
    is_oov = (symbols < 0) | (symbols >= vocab_size)
    symbols[is_oov] = vocab_size + _compute_suffix_classes(
        words.vocabulary.filter(is_oov)
    )
    order = np.argsort(symbols)
    codes = np.empty(len(order), np.min_scalar_type(len(order) + 1))
    codes[order] = np.arange(1, len(order) + 1)
    oov_words = words.vocabulary.take(order[is_oov[order]])
    numeric_columns = {
        "sizes": np.diff(words.bounds) + 1,
        "codes": np.insert(codes[words.codes], words.bounds[1:], END),
        "symbols": np.append(END, symbols[order]).astype(np.int32),
        "buckets": np.append(END, buckets[order]).astype(np.int16),
    }
    return pa.record_batch(
        {
            "doc_ids": to_list_array(docs["doc_id"], [0, len(docs)]),
            **{name: [values.tobytes()] for name, values in numeric_columns.items()},
            "unlisted": to_list_array(oov_words, [0, len(oov_words)]),
        }
    )


def _compute_suffix_classes(words: pa.Array) -> np.ndarray:
    data, offsets = utf8_bytes(words)
    suffixes = np.zeros(len(words), np.int64)
    for i in range(1, _SUFFIX_BYTES + 1):
        suffixes = suffixes << 8 | data[np.maximum(offsets[1:] - i, offsets[:-1])]
    return mix64(suffixes) % WORD_CLASSES
