"""Lexicon and regex voters (labelling functions) for toxicity, and cue mining from labelled texts.

A *cue* is a lowercase word, or a word prefix followed by ``*``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    explode,
    least,
    lit,
    log,
    sort_array,
    xxhash64,
)

from fundwatch.llm.arrays import to_list_array, offsets_to_segment_ids
from fundwatch.llm.batches import apply_text_udf, sum_by_key
from fundwatch.llm.near_dedup import LshConfig
from fundwatch.llm.prob_minhash import Shingles
from fundwatch.llm.words import NOT_ALPHANUMERIC, split_words
from fundwatch.relational import broadcast_if_few_rows, lookup
from fundwatch.sources.folders import Scratch

STEM_LENGTHS = (4, 5, 6)
MAX_VOTERS = 20

# Common abusive English terms, by category.
LEXICONS = {
    "insults": (
        "idiot idiots moron morons imbecile cretin loser losers jerk dimwit halfwit dumbass "
        "jackass fool"
    ).split(),
    "belittling": "stupid dumb pathetic worthless useless brainless incompetent ignorant".split(),
    "disgust": "disgusting repulsive revolting vile filthy ugly hideous".split(),
    "dehumanising": "scum trash garbage vermin filth parasite parasites subhuman".split(),
    "profanity": "fuck* shit shitty bullshit bitch* bastard bastards asshole assholes".split(),
}

# Abusive phrases and writing styles, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|loser|fool|stupid)",
    "threat": r"(?i)\b(?:kill|hurt|beat|destroy|strangle) (?:you|yourself)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|drop dead|nobody likes you)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|1d[i1][o0]t)",
    "shouting": r"(?:[A-Z]{2,} ){2}[A-Z]{2,}!",
}

# A cue is predictive if at least this fraction of its occurrences is in positive texts, and its
# log-likelihood ratio against the base rate reaches this threshold.
_MIN_PRECISION = 0.7
_MIN_EVIDENCE = 8.0

# A text's duplicate count is the largest n such that at least _MIN_SHARED_SIGNATURES of its
# MinHash signatures each occur in n or more texts.
_NUM_SIGNATURES = 8
_MIN_SHARED_SIGNATURES = 3


class Cues:
    """The cues in a batch of texts, by type: whole words, then stems of each length."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, NOT_ALPHANUMERIC)
        self.n_words = np.diff(words.bounds)
        self.text_of = offsets_to_segment_ids(words.bounds)
        self._codes = words.codes
        vocab = pc.utf8_lower(words.vocabulary)
        lengths = pc.utf8_length(vocab)
        self._kinds = [vocab]
        for length in STEM_LENGTHS:
            stems = pc.utf8_replace_slice(vocab, length, 2**31 - 1, "*")
            self._kinds.append(
                pc.if_else(pc.greater_equal(lengths, length), stems, None)
            )

    def uses(self, known_cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index in the batch and the index in ``known_cues`` of every match."""
        word_ids, cue_ids = zip(
            *(self._uses(pc.index_in(vocab, known_cues)) for vocab in self._kinds)
        )
        return np.concatenate(word_ids), np.concatenate(cue_ids)

    def among(self, known_cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the matches as sorted, distinct (text index, index in ``known_cues``) pairs."""
        word_ids, cue_ids = self.uses(known_cues)
        return _distinct_pairs(self.text_of[word_ids], cue_ids)

    def tally(self, labels: np.ndarray, weights: np.ndarray) -> pa.Table:
        """Return each cue's weighted term and document frequency, overall and in positive texts."""
        tables = []
        for encoded in map(pc.dictionary_encode, self._kinds):
            word_ids, word_cues = self._uses(encoded.indices)
            text_ids, text_cues = _distinct_pairs(self.text_of[word_ids], word_cues)
            columns = {"cue": encoded.dictionary}
            for name, cue_ids, row_ids in (
                ("uses", word_cues, self.text_of[word_ids]),
                ("texts", text_cues, text_ids),
            ):
                for prefix, row_weights in (
                    ("", weights),
                    ("positive_", weights * labels),
                ):
                    columns[prefix + name] = np.bincount(
                        cue_ids, row_weights[row_ids]
                    ).astype(float)
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    def _uses(self, vocab_to_cue: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cue_ids = vocab_to_cue.fill_null(-1).to_numpy()
        word_ids = np.flatnonzero((cue_ids >= 0)[self._codes])
        return word_ids, cue_ids[self._codes[word_ids]]


@dataclass(frozen=True)
class Lexicon:
    """A voter that fires when its cues match a minimum number and fraction of a text's words."""

    cues: Sequence[str]
    least_uses: int = 1
    least_share: float = 0.0

    def dense(self) -> "Lexicon":
        """Return a lexicon with the same cues and thresholds that ignore isolated mentions."""
        return Lexicon(self.cues, least_uses=2, least_share=0.005)


@dataclass(frozen=True)
class Voters:
    """Lexicon and regex voters, keyed by name. A regex fires if it matches anywhere in a text."""

    lexicons: Mapping[str, Lexicon]
    patterns: Mapping[str, str]

    def __post_init__(self):
        if len(self.names) > MAX_VOTERS:
            raise ValueError(f"At most {MAX_VOTERS} voters are supported")

    @classmethod
    def english(cls) -> "Voters":
        """Build voters from each of ``LEXICONS``, one combined dense lexicon, and ``PATTERNS``."""
        lexicons = {name: Lexicon(cues) for name, cues in LEXICONS.items()}
        combined = Lexicon([cue for cues in LEXICONS.values() for cue in cues])
        return cls(lexicons | {"much_abuse": combined.dense()}, PATTERNS)

    @property
    def names(self) -> list[str]:
        """The voter names in bitmask order."""
        return [*self.lexicons, *self.patterns]

    def vote(self, texts: pa.Array, cues: Cues) -> np.ndarray:
        """Return a bitmask per text, with a bit set for every voter that fires."""
        mask_by_cue: dict[str, int] = {}
        for bit, lexicon in enumerate(self.lexicons.values()):
            for cue in lexicon.cues:
                mask_by_cue[cue] = mask_by_cue.get(cue, 0) | 1 << bit
        word_ids, cue = cues.uses(pa.array(list(mask_by_cue), pa.string()))
        masks = np.fromiter(mask_by_cue.values(), np.int64)[cue]

        votes = np.zeros(len(texts), np.int64)
        for bit, lexicon in enumerate(self.lexicons.values()):
            matched_words = np.unique(word_ids[masks >> bit & 1 == 1])
            match_counts = np.bincount(
                cues.text_of[matched_words], minlength=len(texts)
            )
            min_matches = np.maximum(
                lexicon.least_uses, lexicon.least_share * cues.n_words
            )
            votes[match_counts >= min_matches] |= 1 << bit
        for bit, pattern in enumerate(self.patterns.values(), len(self.lexicons)):
            votes[np.asarray(pc.match_substring_regex(texts, pattern))] |= 1 << bit
        return votes


def select_predictive_cues(examples: DataFrame, scratch: Scratch) -> list[str]:
    """Return the cues that predict positives in a materialised sample of ``text, label`` (0 to 1).

    A cue qualifies if it occurs mostly in positive texts, and in significantly more of them than
    expected by chance. Every rare word of a heavily duplicated positive text would pass that test,
    so the exact and near duplicates of a text share a total weight of one.
    """
    weights = broadcast_if_few_rows(
        scratch.save(_compute_duplicate_weights(examples, scratch))
    )
    weighted = lookup(examples.withColumn("node", xxhash64("text")), weights, "node")
    base_rate = weighted.agg(
        F.sum(col("label") * col("weight")) / F.sum("weight")
    ).first()[0]
    base_rate = min(max(base_rate or 0.0, 1e-6), 1 - 1e-6)
    cue_counts = sum_by_key(
        weighted,
        lambda batch: Cues(batch["text"]).tally(
            batch["label"].to_numpy(), batch["weight"].to_numpy()
        ),
        "cue string, uses double, positive_uses double, texts double, positive_texts double",
    )
    is_precise = col("positive_uses") >= _MIN_PRECISION * col("uses")
    cue_rate = least(col("positive_texts") / col("texts"), lit(1 - 1e-9))
    kl_divergence = cue_rate * log(cue_rate / base_rate) + (1 - cue_rate) * log(
        (1 - cue_rate) / (1 - base_rate)
    )
    is_significant = F.round(col("texts") * kl_divergence, 6) >= _MIN_EVIDENCE
    predictive_cues = cue_counts.filter(
        is_precise & (cue_rate > base_rate) & is_significant
    )
    return sorted(predictive_cues.select("cue").toArrow()["cue"].to_pylist())


def _compute_duplicate_weights(examples: DataFrame, scratch: Scratch) -> DataFrame:
    """Return a ``weight`` of 1 / duplicate count for each text hash (``node``)."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        keys = Shingles.of(texts, LshConfig.shingle_words).band_keys(_NUM_SIGNATURES, 1)
        return to_list_array(keys.ravel(), np.arange(len(texts) + 1) * _NUM_SIGNATURES)

    signatures = apply_text_udf(compute_signatures, "array<bigint>", "text").alias(
        "signatures"
    )
    entries = scratch.save(examples.select(xxhash64("text").alias("node"), signatures))
    entries = entries.select("node", explode("signatures").alias("signature"))
    bucket_sizes = sort_array(collect_list("count"), asc=False)
    return (
        lookup(entries.distinct(), entries.groupBy("signature").count(), "signature")
        .groupBy("node")
        .agg((1 / element_at(bucket_sizes, _MIN_SHARED_SIGNATURES)).alias("weight"))
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(first << 32 | second)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys >> 32, keys & (1 << 32) - 1
