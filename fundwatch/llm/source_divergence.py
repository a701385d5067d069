"""Audit how term distributions differ between the sources of each language.

A *group* is the set of documents with the same ``lang`` and ``source``. A term's *share* is its
smoothed relative frequency in the group, scaled to an integer so that results are exact and
independent of summation order. Unusually similar sources are likely to be mirrors, and the terms
an outlier source overuses indicate its actual content: spam, boilerplate or another language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    lit,
    nullifzero,
    row_number,
    zeroifnull,
)

from fundwatch.llm.arrays import offsets_to_segment_ids
from fundwatch.llm.batches import partial_sum_by_key
from fundwatch.llm.corpus import sanitize_text
from fundwatch.llm.row_accumulation import TilingConfig, compute_l1_distances
from fundwatch.llm.words import split_words
from fundwatch.relational import broadcast_if_small, lookup, union_all
from fundwatch.session import run_concurrently
from fundwatch.sources.folders import Scratch, materialize

GROUP_COLUMNS = ["lang", "source"]

_NON_LETTER_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())
_TERM_COUNT_SCHEMA = (
    "lang string, source string, term string, uses bigint, n_docs bigint"
)


@dataclass(frozen=True)
class AuditConfig:
    """Settings for vocabulary filtering, share scaling and the number of terms reported per group.

    A language's vocabulary is the V terms found in at least ``min_docs`` of its documents. Given N
    total occurrences, a share is ``1 + floor(scale * (uses + smoothing) / (N + smoothing * V))``.
    """

    min_docs: int = 30
    smoothing: int = 5
    scale: int = 10**9
    top_terms: int = 50

    def __post_init__(self):
        if min(self.min_docs, self.smoothing, self.scale, self.top_terms) < 1:
            raise ValueError("All numbers of an audit rule must be positive")

    def share(self, term_count: Column, total_count: Column, n_terms: Column) -> Column:
        """Compute a term's share, exactly for counts of any size; null if there are no terms."""
        numerator = (term_count + self.smoothing).cast("decimal(19, 0)") * self.scale
        denominator = nullifzero(total_count + self.smoothing * n_terms)
        return 1 + call_function("div", numerator, denominator)


@dataclass(frozen=True)
class SourceAudit:
    """Audit result tables. Within each group, ``rank`` starts at 1 for the largest value.

    ``distances`` has ``lang, source, peer, distance, rank`` for each other source of the language:
    the L1 distance between their shares over the vocabulary. ``overused`` has ``lang, source,
    term, excess, rank`` for the terms whose share most exceeds their language-wide share.
    """

    distances: DataFrame
    overused: DataFrame


def audit_sources(
    docs: DataFrame,
    config: AuditConfig = AuditConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> SourceAudit:
    """Compare all groups within each language, using the full ``text`` of every document.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A null text,
    language or source is treated as empty, and duplicate rows count as separate documents. A group
    with no vocabulary terms is compared on smoothing alone, and a language with an empty vocabulary
    has distances of 0. Ties are broken by the UTF-8 order of the peer or term. Empty input produces
    empty tables.
    """
    spark = docs.sparkSession
    texts = docs.select(
        *(sanitize_text(name).alias(name) for name in (*GROUP_COLUMNS, "text"))
    )
    with Scratch(spark) as scratch:
        term_counts = scratch.save(
            partial_sum_by_key(texts, _count_terms, _TERM_COUNT_SCHEMA, n_keys=3)
        )
        vocabulary = scratch.save(_build_vocabulary(term_counts, config))
        postings = scratch.save(
            lookup(term_counts, broadcast_if_small(vocabulary), ["lang", "term"])
            .groupBy(*GROUP_COLUMNS, "term", "lang_uses")
            .agg(F.sum("uses").alias("uses"))
        )
        group_totals = scratch.save(_compute_group_totals(texts, postings, vocabulary))
        shares = lookup(postings, group_totals, GROUP_COLUMNS).withColumn(
            "share", config.share(col("uses"), col("all_uses"), col("n_terms"))
        )
        tables = run_concurrently(
            spark,
            lambda: materialize(
                _compute_source_distances(shares, group_totals, config, tiling),
                "source-distances",
            ),
            lambda: materialize(_find_overused_terms(shares, config), "overused-terms"),
        )
    return SourceAudit(*tables)


def _count_terms(docs: pa.RecordBatch) -> pa.Table:
    """Count term occurrences, returning one row per document and distinct term."""
    words = split_words(docs["text"], _NON_LETTER_BYTES)
    pairs, counts = np.unique(
        offsets_to_segment_ids(words.bounds) << 32 | words.codes, return_counts=True
    )
    doc_idx, term_idx = np.divmod(pairs, 1 << 32)
    term_columns = {
        "term": words.vocabulary.take(term_idx),
        "uses": counts,
        "n_docs": np.ones_like(counts),
    }
    return pa.table(
        {name: docs[name].take(doc_idx) for name in GROUP_COLUMNS} | term_columns
    )


def _build_vocabulary(term_counts: DataFrame, config: AuditConfig) -> DataFrame:
    return (
        term_counts.groupBy("lang", "term")
        .agg(F.sum("uses").alias("lang_uses"), F.sum("n_docs").alias("n_docs"))
        .filter(col("n_docs") >= config.min_docs)
        .drop("n_docs")
    )


def _compute_group_totals(
    texts: DataFrame, postings: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Compute group and language totals for every group, including groups with no terms."""
    group_totals = (
        union_all(
            [texts.select(*GROUP_COLUMNS), postings.select(*GROUP_COLUMNS, "uses")]
        )
        .groupBy(*GROUP_COLUMNS)
        .agg(F.sum("uses").alias("all_uses"), count("uses").alias("n_postings"))
    )
    language_totals = vocabulary.groupBy("lang").agg(
        F.sum("lang_uses").alias("all_lang_uses"), count("*").alias("n_terms")
    )
    return lookup(group_totals, language_totals, "lang", "left").fillna(0)


def _compute_source_distances(
    shares: DataFrame,
    group_totals: DataFrame,
    config: AuditConfig,
    tiling: TilingConfig,
) -> DataFrame:
    key_columns = col("lang").alias("matrix"), col("source").alias("row")
    baseline = config.share(lit(0), col("all_uses"), col("n_terms"))
    distances = compute_l1_distances(
        group_totals.select(
            *key_columns,
            zeroifnull(baseline).alias("baseline"),
            "n_postings",
            "n_terms"
        ),
        shares.select(*key_columns, "term", col("share").alias("value")),
        tiling,
    )
    return _rank_within_group(
        distances.toDF(*GROUP_COLUMNS, "peer", "distance"), "distance", "peer"
    )


def _find_overused_terms(shares: DataFrame, config: AuditConfig) -> DataFrame:
    language_share = config.share(
        col("lang_uses"), col("all_lang_uses"), col("n_terms")
    )
    excess_shares = shares.select(
        *GROUP_COLUMNS, "term", (col("share") - language_share).alias("excess")
    )
    ranked = _rank_within_group(excess_shares.filter("excess > 0"), "excess", "term")
    return ranked.filter(col("rank") <= config.top_terms)


def _rank_within_group(df: DataFrame, value_col: str, tiebreak_col: str) -> DataFrame:
    window = Window.partitionBy(*GROUP_COLUMNS).orderBy(desc(value_col), tiebreak_col)
    return df.withColumn("rank", row_number().over(window))
