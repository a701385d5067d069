import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fundwatch.llm.arrays import merge_ranges, slice_by_budget
from fundwatch.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, split_words

TEXTS = st.lists(st.text("aZ09 \t\n._é😀\x00", max_size=12), max_size=8)


def to_word_lists(words) -> list[list[str]]:
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(max_examples=200)
@given(TEXTS, st.sampled_from([pa.string(), pa.large_string()]))
def test_split_words_matches_reference_regex(texts, arrow_type):
    column = pa.array(["skipped", *texts], arrow_type)[1:]
    for separators, pattern in (
        (WHITE_SPACE, r"[^\x20\x09-\x0D]+"),
        (NOT_ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        expected = [re.findall(pattern, text.replace("Z", "z")) for text in texts]
        assert to_word_lists(split_words(column, separators)) == expected


def test_splits_unspaced_scripts_into_characters():
    texts = pa.array(["「日本。」Abc語！ 한국어 é😀 」x", "）"])
    assert to_word_lists(split_words(texts, WHITE_SPACE, unspaced=True)) == [
        ["「", "日", "本", "。」", "abc", "語", "！", "한국어", "é😀", "」", "x"],
        ["）"],
    ]


def test_word_hash_is_stable_across_chunks_and_differs_for_anagrams():
    first_hashes = split_words(pa.array(["ab ba ab\x00"]), WHITE_SPACE).hashes()
    second_hashes = split_words(pa.array(["x", "BA"]), WHITE_SPACE).hashes()
    assert len(set(first_hashes)) == 3 and second_hashes[1] == first_hashes[1]


def test_merges_overlapping_but_not_adjacent_ranges():
    starts, ends = merge_ranges(np.array([9, 0, 2, 5]), np.array([12, 5, 3, 10]))
    assert list(zip(starts, ends)) == [(0, 5), (5, 12)]


def test_oversized_item_gets_separate_slice():
    slices = slice_by_budget(np.array([2, 3, 9, 1, 1]), 5)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 5)]
