"""Vectorised word tokenisation of text batches, without creating a Python object per word."""

from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa

from fundwatch.llm.arrays import (
    sizes_to_offsets,
    mix64,
    sum_segments,
    concat_ranges,
    utf8_bytes,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

LOWER_CASE = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())

# Chinese and Japanese are written without spaces. These ranges cover their punctuation, kana,
# ideographs and full-width forms. Closing brackets stay attached to the preceding character.
UNSPACED_RANGES = (("\u3000", "\u9fff"), ("\uff00", "\uffef"))
UNSPACED_CLOSERS = "」』）"


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    ``codes`` holds each word's index in ``vocabulary``, and ``bounds`` holds each text's offsets
    into ``codes``. ``starts`` and ``ends`` are byte offsets into the concatenated texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        """Count the occurrences of each word in the vocabulary."""
        return np.bincount(self.codes, minlength=len(self.vocabulary))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that depends only on its content."""
        return hash_words(self.vocabulary)[self.codes]


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, offsets = utf8_bytes(words)
    positions = concat_ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))
    return mix64(sum_segments(mix64(positions << 8 | data), offsets))


def byte_in(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes of ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), bool
    )


def split_words(
    texts: pa.Array,
    separators: bytes,
    lower: bool = True,
    detached: bytes = b"",
    unspaced: bool = False,
) -> Words:
    """Split texts into words on ASCII ``separators``, lowercasing A-Z if ``lower`` is set.

    A character in ``detached`` also starts a new word when it follows an ASCII letter. With
    ``unspaced``, each character of a script written without spaces is a separate word.
    """
    byte_values, text_offsets = utf8_bytes(texts)
    data = byte_values.tobytes()
    in_word = ~byte_in(data, separators)

    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    if detached:
        is_boundary[1:-1] |= (
            byte_in(data, detached)[1:] & byte_in(data, ascii_letters.encode())[:-1]
        )
    if unspaced:
        _mark_cjk_boundaries(byte_values, is_boundary)
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1

    packed = data.translate(LOWER_CASE if lower else None, separators)
    offsets = sizes_to_offsets(ends - starts).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(packed)
    )
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    return Words(
        encoded.dictionary, codes, np.searchsorted(starts, text_offsets), starts, ends
    )


def _mark_cjk_boundaries(byte_values: np.ndarray, is_boundary: np.ndarray) -> None:
    """Mark word boundaries around CJK characters, in place.

    Each of these characters is three bytes in UTF-8, which are compared as a single integer.
    """

    def utf8_int(char: str) -> int:
        return int.from_bytes(char.encode())

    starts = np.flatnonzero(byte_values >= UNSPACED_RANGES[0][0].encode()[0])
    chars = (
        byte_values[starts].astype(np.int32) << 16
        | byte_values[starts + 1].astype(np.int32) << 8
    )
    chars |= byte_values[starts + 2]
    in_range = [
        (chars >= utf8_int(low)) & (chars <= utf8_int(high))
        for low, high in UNSPACED_RANGES
    ]
    bracket_starts = starts[np.isin(chars, list(map(utf8_int, UNSPACED_CLOSERS)))]
    starts = starts[np.any(in_range, axis=0)]
    was_boundary = is_boundary[bracket_starts]
    is_boundary[starts] = is_boundary[starts + 3] = True
    is_boundary[bracket_starts] = was_boundary
