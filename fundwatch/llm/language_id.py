"""Language identification with a string kernel.

The kernel counts the distinct byte n-grams of several lengths that two texts share, normalised so
that self-similarity is 1. One-versus-rest kernel ridge regression is solved in the span of a few
hundred landmark texts (the Nyström approximation). Because the kernel is a dot product of presence
vectors, the landmark coefficients can be converted to one primal weight per n-gram and language,
so a batch of texts is scored with a single matrix product.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number, struct, xxhash64

from fundwatch.llm.arrays import (
    GOLDEN_GAMMA,
    offsets_to_segment_ids,
    to_struct_array,
    utf8_bytes,
)
from fundwatch.llm.batches import map_chunks, apply_text_udf
from fundwatch.llm.corpus import in_sample, sanitize_text
from fundwatch.llm.words import LOWER_CASE
from fundwatch.sources.folders import Scratch

UNDETERMINED = "und"
GRAM_LENGTHS = (2, 3, 4)
LANDMARKS = 256
EXAMPLES_PER_LANGUAGE = 2000
RIDGE = 0.01
MAX_LANGUAGES = 1000
MIN_MARGIN = 0.05

_GRAM_BITS = 18
_BATCH_LIMITS = {"max_bytes": 2**17, "max_rows": 128}
_GRAMS_PER_PRODUCT = 8192
_SLICE_BYTES = 2**17


@dataclass(frozen=True)
class LanguageClassifier:
    """A linear classifier over hashed n-grams.

    ``weights[row_of[ngram], k]`` is the weight for ``languages[k]``; row 0 is for unknown n-grams.
    """

    languages: list[str]
    row_of: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``lead``; see ``identify_languages``."""
        return_type = "struct<lang_pred: string, score: double, lead: double>"
        return apply_text_udf(self._predict, return_type, text, **_BATCH_LIMITS)

    def _predict(self, texts: pa.Array) -> pa.Array:
        ngrams, vectors = _build_presence_vectors(texts)
        outputs = (vectors @ self.weights[self.row_of[ngrams]]).astype(float)
        residual = 1 - outputs.sum(axis=1, keepdims=True)
        scores = outputs + residual / max(len(self.languages), 1)
        scores *= np.asarray(pc.match_substring_regex(texts, r"\pL"))[:, None]

        # Prepend two zero columns as fallbacks for an undetermined language and a missing runner-up.
        scores = np.pad(scores, ((0, 0), (2, 0)))
        runner_up, best = np.sort(scores.clip(0, 1), axis=1)[:, -2:].T
        labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages])
        return to_struct_array(
            lang_pred=labels.take(scores.argmax(axis=1)),
            score=best,
            lead=best - runner_up,
        )


def train_language_classifier(
    docs: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    landmarks: int = LANDMARKS,
    ridge: float = RIDGE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageClassifier:
    """Train on the full text of about ``examples_per_language`` documents per ``lang``.

    Documents with a null ``lang`` or no letters are skipped, and examples are deduplicated.
    Landmarks are sampled evenly across languages, with at least one per language.

    Each task holds up to a megabyte of weights per language, so more than ``max_languages``
    distinct ``lang`` values (likely the wrong column) raises ``ValueError``. Languages are never
    dropped to fit the limit.
    """
    labelled = docs.select("doc_id", "text", col("lang").cast("string")).dropna(
        subset="lang"
    )
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} different values")

    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.save(
            labelled.join(
                broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
            )
            .filter(in_sample(examples_per_language, col("count")))
            .select("lang", sanitize_text().alias("text"))
            .filter(col("text").rlike(r"\p{L}"))
            .distinct()
        )
        landmark_table = _select_landmarks(examples, max(landmarks, len(lang_counts)))
        languages = sorted(set(landmark_table["lang"].to_pylist()))
        basis = _Landmarks.of(landmark_table["grams"].to_pylist())
        gram_matrix, rhs = _compute_normal_equations(examples, basis, languages)

    penalty = ridge * basis.own_kernel() + 1e-9 * np.eye(len(gram_matrix))
    return LanguageClassifier(
        languages, *basis.folded(np.linalg.solve(gram_matrix + penalty, rhs))
    )


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Return ``doc_id, lang_pred, score, lead`` for each row, based only on its full text.

    ``score`` is the top language's regression output, after shifting all outputs equally to sum to
    1 and clipping to [0, 1]. ``lead`` is its margin over the runner-up, and is near 0 for text
    unlike any training language. Ties are broken alphabetically. Null texts and texts without
    letters get ``und`` with 0 for both values, as do all texts if the classifier has no languages.
    """
    prediction = classifier.predict(sanitize_text()).alias("guess")
    return docs.select(col("doc_id").cast("long"), prediction).select(
        "doc_id", "guess.*"
    )


def filter_by_language_margin(
    docs: DataFrame, classifier: LanguageClassifier, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Keep rows whose predicted language leads by at least ``min_margin``, with all columns."""
    predictions = docs.select(
        struct("*").alias("row"), classifier.predict(sanitize_text()).alias("is")
    )
    is_confident = (col("is.lang_pred") != UNDETERMINED) & (
        col("is.lead") >= min_margin
    )
    return predictions.filter(is_confident).select("row.*")


@dataclass(frozen=True)
class _Landmarks:
    """A bit-packed presence matrix (hashed n-grams by landmarks) and each landmark's L2 norm."""

    bits: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, bitmaps: list[bytes]) -> "_Landmarks":
        bits = np.zeros((2**_GRAM_BITS, len(bitmaps) // 8 + 1), np.uint8)
        norms = np.zeros(len(bitmaps), np.float32)
        for i, bitmap in enumerate(bitmaps):
            ngrams = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
            bits[ngrams, i // 8] |= 128 >> i % 8
            norms[i] = len(ngrams) ** 0.5
        return cls(bits, norms)

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        ngrams, vectors = _build_presence_vectors(texts)
        return sum(
            vectors[:, span] @ block for span, block in self._blocks(ngrams)
        ).astype(float)

    def own_kernel(self) -> np.ndarray:
        blocks = (block.astype(float) for _, block in self._blocks(self._grams()))
        return sum(
            (block.T @ block for block in blocks), np.zeros((len(self.norms),) * 2)
        )

    def folded(self, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert landmark coefficients to the ``row_of`` index and per-n-gram ``weights``."""
        ngrams = self._grams()
        ngram_to_row = np.zeros(len(self.bits), np.int32)
        ngram_to_row[ngrams] = np.arange(1, len(ngrams) + 1)
        weights = [block @ coefficients for _, block in self._blocks(ngrams)]
        return ngram_to_row, np.vstack(
            [np.zeros(coefficients.shape[1]), *weights], dtype=np.float32
        )

    def _grams(self) -> np.ndarray:
        return np.flatnonzero(self.bits.any(axis=1))

    def _blocks(self, ngrams: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the landmarks' unit vectors restricted to ``ngrams``, in blocks of bounded size."""
        for start in range(0, len(ngrams), _GRAMS_PER_PRODUCT):
            span = slice(start, start + _GRAMS_PER_PRODUCT)
            presence = np.unpackbits(
                self.bits[ngrams[span]], axis=1, count=len(self.norms)
            )
            yield span, presence / self.norms


def _build_presence_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's distinct n-gram hashes and each text's L2-normalised vector over them."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    content, offsets = utf8_bytes(
        pc.binary_join_element_wise(space, texts, space, empty)
    )
    data = np.frombuffer(content.tobytes().translate(LOWER_CASE), np.uint8)
    if len(texts) == 1:
        ngrams = _hash_ngrams_in_slices(data)
        return ngrams, np.full((1, len(ngrams)), len(ngrams) ** -0.5, np.float32)
    text_ids = offsets_to_segment_ids(offsets)

    # N-grams that cross a text boundary go to a sentinel bucket, whose column is dropped.
    sentinel = 2**_GRAM_BITS
    seen = np.zeros(sentinel + 1, bool)
    hashes_by_length = list(_hash_ngrams(data))
    for length, hashes in zip(GRAM_LENGTHS, hashes_by_length):
        hashes[text_ids[: len(hashes)] != text_ids[length - 1 :]] = sentinel
        seen[hashes] = True

    ngrams = np.flatnonzero(seen[:sentinel])
    ngram_to_column = np.full(sentinel + 1, len(ngrams), np.int32)
    ngram_to_column[ngrams] = np.arange(len(ngrams))
    presence = np.zeros((len(texts), len(ngrams) + 1), np.float32)
    row_starts = text_ids * presence.shape[1]
    for hashes in hashes_by_length:
        presence.ravel()[row_starts[: len(hashes)] + ngram_to_column[hashes]] = 1
    vectors = presence[:, :-1]
    vectors *= vectors.sum(axis=1, keepdims=True) ** -0.5
    return ngrams, vectors


def _hash_ngrams_in_slices(data: np.ndarray) -> np.ndarray:
    """Return the distinct n-gram hashes of a single text of any length.

    Slices overlap so that n-grams spanning a slice boundary are not lost.
    """
    seen = np.zeros(2**_GRAM_BITS, bool)
    for start in range(0, len(data), _SLICE_BYTES):
        for hashes in _hash_ngrams(
            data[start : start + _SLICE_BYTES + max(GRAM_LENGTHS) - 1]
        ):
            seen[hashes] = True
    return np.flatnonzero(seen)


def _hash_ngrams(data: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes at every byte offset, one array per length in ``GRAM_LENGTHS``."""
    packed = data.astype(np.uint64) + 256
    for length in range(1, max(GRAM_LENGTHS) + 1):
        if length in GRAM_LENGTHS:
            yield (packed * GOLDEN_GAMMA >> 64 - _GRAM_BITS).view(np.int64)
        packed = packed[:-1] << 8 | data[length:]


def _select_landmarks(examples: DataFrame, n_landmarks: int) -> pa.Table:
    """Select landmarks round-robin across languages and return their ``lang`` and ``grams``.

    ``grams`` is a bitmap whose size is fixed regardless of text length.
    """

    def build_bitmaps(texts: pa.Array) -> pa.Array:
        ngrams, vectors = _build_presence_vectors(texts)
        presence = np.zeros((len(texts), 2**_GRAM_BITS), bool)
        presence[:, ngrams] = vectors > 0
        return pa.array(
            [row.tobytes() for row in np.packbits(presence, axis=1)], pa.binary()
        )

    rank_in_lang = row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("text"))
    )
    landmarks = (
        examples.withColumn("turn", rank_in_lang)
        .orderBy("turn", "lang")
        .limit(n_landmarks)
    )
    bitmap = apply_text_udf(build_bitmaps, "binary", "text", **_BATCH_LIMITS)
    return landmarks.select("lang", bitmap.alias("grams")).toArrow()


def _compute_normal_equations(
    examples: DataFrame, basis: _Landmarks, languages: list[str]
) -> list[np.ndarray]:
    """Compute KᵀK and KᵀY for kernel matrix K and one-hot labels Y, summed across partitions."""
    shape = (len(basis.norms), len(basis.norms) + len(languages))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            kernel = basis.kernel(batch["text"])
            labels = np.equal.outer(batch["lang"].to_pylist(), languages)
            sums += kernel.T @ np.hstack([kernel, labels])
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": flat_indices, "amount": sums.ravel()[flat_indices]}
        )

    partial_sums = map_chunks(
        examples, aggregate_partition, "cell bigint, amount double", **_BATCH_LIMITS
    )
    flat_indices, values = partial_sums.groupBy("cell").sum("amount").toArrow().columns
    total = np.zeros(shape)
    total.ravel()[flat_indices.to_numpy()] = values.to_numpy()
    return np.hsplit(total, [shape[0]])
