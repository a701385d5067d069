"""Exact BPE token counts for every prefix of a word, using dynamic programming.

Dropping the last token of an encoding gives the encoding of the remaining text. It is therefore
enough to track the last token at each byte offset: the count there is one more than the count at
that token's start. The last token is initialised to the byte itself and extended leftwards while a
merge rule joins it to the preceding token. Each byte costs a few lookups regardless of word length.
"""

import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterable
from functools import cache, lru_cache

from tokenizers import Tokenizer

# Supported tokenizer configuration: the normalisers and the pre-tokenizer split pattern.
NORMALISERS = ["NFC", "Replace", "Lowercase"]
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
PIECE_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])

_CONTRACTION_PREFIXES = {
    contraction[:end] for contraction in CONTRACTIONS for end in (1, -1)
}
_CLOSED, _LETTERS, _SIGNS = range(3)
_BOUNDARY = -1
_SHARED_CHARS = 64
_PAIR_CACHE_SIZE = 2**18

# State after a prefix: DP table size, token count, kind of the open pre-token, pending contraction
# prefix, and the token count before that contraction.
_State = tuple[int, int, int, str, int]


def validate_tokenizer_definition(definition: bytes) -> None:
    """Raise ``ValueError`` unless prefixes can be counted exactly for this ``tokenizers`` file."""
    config = json.loads(definition)
    normalisers = (config["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    if not (
        config["model"].get("end_of_word_suffix")
        and [step["type"] for step in normalisers] == NORMALISERS
        and [step.get("pattern") for step in pre_tokenizers]
        == [{"Regex": PIECE_PATTERN}, None]
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
        and not any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "Prefix counts need a lower-casing byte-level BPE with word-end marks"
        )
    Merges(config["model"])


@cache
def joining_characters() -> frozenset[str]:
    """Return the characters that normalisation may compose or reorder with the preceding one."""
    combining_chars = set()
    for char in map(chr, range(sys.maxunicode + 1)):
        first, *rest = unicodedata.normalize("NFD", char)
        combining_chars.update(rest)
        if unicodedata.combining(first):
            combining_chars.add(char)
    return frozenset(combining_chars)


class Merges:
    """A BPE merge table, with token IDs assigned in merge order."""

    def __init__(self, model: dict):
        self.word_end = model["end_of_word_suffix"]
        alphabet = [
            token
            for token in model["vocab"]
            if len(token.removesuffix(self.word_end)) == 1
        ]
        self.numbers = {token: token_id for token_id, token in enumerate(alphabet)}
        self.widths = [1] * len(alphabet)
        self._right_parts = [_BOUNDARY] * len(alphabet)
        self._made = {}
        for merge in model["merges"]:
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right = map(self.numbers.get, pair)
            if left is None or right is None or "".join(pair) in self.numbers:
                raise ValueError(
                    f"The merge {merge} does not make a new token from earlier ones"
                )
            self.numbers["".join(pair)] = self._made[left, right] = len(self.widths)
            self.widths.append(self.widths[left] + self.widths[right])
            self._right_parts.append(right)
        self.widest = max(self.widths)

    def grown(self, prev_token: int, token: int) -> int:
        """Return the token that ``token`` first merges into after ``prev_token``, or 0 if none.

        The left-hand candidates are ``prev_token`` and, recursively, its right child down to a
        single byte. A merge applies only if it precedes the merge that consumed that candidate.
        """
        best_merge, consumed_by = 0, len(self.widths)
        while prev_token != _BOUNDARY:
            merged = self._made.get((prev_token, token), consumed_by)
            if merged < consumed_by:
                best_merge = merged
            consumed_by = prev_token
            prev_token = self._right_parts[prev_token]
        return best_merge


class PrefixCounter:
    """Counts the tokens in each prefix as if it were tokenized independently.

    The DP table stores the last token and count at each byte, assuming the pre-token continues.
    """

    def __init__(self, definition: bytes, combining_chars: frozenset[str]):
        config = json.loads(definition)
        tokenizer = Tokenizer.from_buffer(definition)
        self._merges = Merges(config["model"])
        self._joining = combining_chars
        self._specials = tuple(token["content"] for token in config["added_tokens"])
        self._normalised = tokenizer.normalizer.normalize_str
        self._pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        self._normal_form, self._spelling = cache(self._normalised), cache(self._spelt)
        self._grown = lru_cache(_PAIR_CACHE_SIZE)(self._merges.grown)
        self._last, self._totals = array("i"), array("i")

    def counts(self, words: Iterable[str]) -> array:
        """Return the token count after each code point of each word, as one flat array.

        Sort the input for speed: table entries are reused for prefixes that adjacent words share.
        """
        counts = array("i")
        prev_word = ""
        states = [(0, 0, _CLOSED, "", 0)]
        for word in words:
            prefix_len = 0
            max_prefix_len = min(len(word), len(states)) - 1
            while (
                prefix_len < max_prefix_len
                and word[prefix_len] == prev_word[prefix_len]
            ):
                prefix_len += 1
            while prefix_len and word[prefix_len] in self._joining:
                prefix_len -= 1
            start = len(counts) - len(prev_word)
            table_size = states[prefix_len][0]
            counts += counts[start : start + prefix_len]
            del (
                states[prefix_len + 1 :],
                self._last[table_size:],
                self._totals[table_size:],
            )
            self._finish(word, states, counts)
            prev_word = word
        return counts

    def _finish(self, word: str, states: list[_State], counts: array) -> None:
        """Append counts for the rest of a word, resuming from the cached prefix ``states``."""
        state = cluster_start_state = states[-1]
        cluster = ""
        for pos in range(len(states) - 1, len(word)):
            char = word[pos]
            if char == ">" and word.endswith(self._specials, 0, pos + 1):
                start = word.rindex("<", 0, pos)
                prev_count = counts[start - pos - 1] if start else 0
                state = cluster_start_state = (
                    len(self._last),
                    prev_count + 1,
                    _CLOSED,
                    "",
                    0,
                )
                new_chars = cluster = ""
            elif char in self._joining:
                composed = self._normalised(cluster + char)
                new_chars = composed.removeprefix(self._normalised(cluster))
                if len(new_chars) == len(composed):
                    state = self._resumed(cluster_start_state)
                cluster += char
            else:
                cluster_start_state = state
                cluster = char
                new_chars = self._normal_form(char)
            for normalised_char in new_chars:
                state = self._after(state, normalised_char)
            counts.append(state[1])
            if pos < _SHARED_CHARS:
                states.append(state)

    def _after(self, state: _State, char: str) -> _State:
        """Advance the state by one normalised character."""
        _, count, open_kind, pending, count_before_pending = state
        kind, tokens, end_token = self._spelling(char)
        if pending:
            pending += char
            if pending in CONTRACTIONS:
                tokens = [self._merges.numbers[symbol] for symbol in pending]
                kind, count = _CLOSED, count_before_pending
        if kind != open_kind or kind == _CLOSED:
            self._last.append(_BOUNDARY)
            self._totals.append(count)
            if char == "'":
                pending, count_before_pending = char, count
        if tokens:
            for token in tokens:
                token, total = self._ending(token, len(self._last))
                self._last.append(token)
                self._totals.append(total)
            count = self._ending(end_token, len(self._last) - 1)[1]
        pending = pending if pending in _CONTRACTION_PREFIXES else ""
        return len(self._last), count, kind, pending, count_before_pending

    def _ending(self, token: int, pos: int) -> tuple[int, int]:
        """Apply the DP recurrence: return the last token and count for a byte token at ``pos``."""
        prev_pos = pos - 1
        while merged := self._grown(self._last[prev_pos], token):
            token = merged
            prev_pos = pos - self._merges.widths[merged]
        return token, self._totals[prev_pos] + 1

    def _resumed(self, state: _State) -> _State:
        """Restore an earlier state by copying its table's tail, up to the maximum token width."""
        table_size = state[0]
        lookback = slice(max(table_size - self._merges.widest, 0), table_size)
        self._last += self._last[lookback]
        self._totals += self._totals[lookback]
        return state

    def _spelt(self, char: str) -> tuple[int, list[int], int]:
        """Return a character's pre-token kind, byte tokens, and last byte's end-of-word token."""
        pre_tokens = self._pieces(char)
        token_ids = self._merges.numbers
        if not pre_tokens:
            return _CLOSED, [], _BOUNDARY
        kind = _CLOSED
        if len(self._pieces(char + char)) == 1:
            kind = _LETTERS if len(self._pieces("a" + char)) == 1 else _SIGNS
        symbols = pre_tokens[0][0]
        end_token = token_ids[symbols[-1] + self._merges.word_end]
        return kind, [token_ids[symbol] for symbol in symbols], end_token
