import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from fundwatch.llm import queries
from fundwatch.llm.row_accumulation import TilingConfig
from fundwatch.llm.source_divergence import AuditConfig, audit_sources
from tests.llm.support import (
    assert_agrees_with_sql,
    make_documents,
    edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import collect_multiset


def brute_force_divergence(rows, config: AuditConfig) -> tuple[Counter, Counter]:
    """Compute expected distances and overused terms from dense term frequency vectors."""
    term_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        matches = re.findall(rb"[A-Za-z\x80-\xff]+", (text or "").encode())
        terms = [term.lower().decode() for term in matches]
        term_counts[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def normalize_counts(counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(counts[term] + config.smoothing for term in vocab)
        return {
            term: 1 + config.scale * (counts[term] + config.smoothing) // total
            for term in vocab
        }

    def rank_by_value(group: tuple, values: dict[str, int]) -> list[tuple]:
        sorted_keys = sorted(values, key=lambda key: (-values[key], key.encode()))
        return [
            (*group, key, values[key], rank) for rank, key in enumerate(sorted_keys, 1)
        ]

    distances, overused = Counter(), Counter()
    for (lang, source), counts in term_counts.items():
        vocab = [
            term
            for term, n_docs in doc_freqs[lang].items()
            if n_docs >= config.min_docs
        ]
        peers = {
            peer: peer_counts
            for (peer_lang, peer), peer_counts in term_counts.items()
            if peer_lang == lang
        }
        source_freqs, baseline_freqs = normalize_counts(
            counts, vocab
        ), normalize_counts(sum(peers.values(), Counter()), vocab)
        l1_distances = {
            peer: sum(
                abs(source_freqs[term] - freq)
                for term, freq in normalize_counts(peer_counts, vocab).items()
            )
            for peer, peer_counts in peers.items()
            if peer != source
        }
        excess = {
            t: source_freqs[t] - baseline_freqs[t]
            for t in vocab
            if counts[t] and source_freqs[t] > baseline_freqs[t]
        }
        distances.update(rank_by_value((lang, source), l1_distances))
        overused.update(rank_by_value((lang, source), excess)[: config.top_terms])
    return distances, overused


def mixed_rows() -> list[tuple]:
    """Return rows with skewed and duplicate sources, plus groups and a language with no terms."""
    rng = random.Random(1)
    sources = ["hot"] * 12 + [*"abcdefghij", "", None, "\uff5e", "\U0001f4c8"]
    rows = [
        (n, generate_text(n, rng.randrange(200), lang), lang, rng.choice(sources))
        for n, lang in enumerate(["aa", "aa", "bb", "cc"] * 60)
    ]
    rows += [
        (300, generate_text(1, 90).upper(), "aa", source)
        for source in ("twin", "Twin", "twin2")
    ]
    rows += [
        (301, "12 3", "aa", "mute"),
        (302, None, "aa", "null"),
        (303, "a_b1c", "lone", "x"),
    ]
    rows += [(304, "once", "rare", "x"), (305, "twice", "rare", "y")]
    return rows + [
        (*row, None, "xy"[n % 2]) for n, row in enumerate(edge_case_documents())
    ]


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(block_rows=4, shard_postings=300)]
)
def test_audit_matches_brute_force_regardless_of_tiling(spark, tiling):
    config = AuditConfig(min_docs=3, top_terms=7)
    audit = audit_sources(
        make_documents(spark, mixed_rows()).repartition(5), config, tiling
    )
    distances, overused = brute_force_divergence(mixed_rows(), config)
    assert (
        collect_multiset(audit.distances) == distances
        and collect_multiset(audit.overused) == overused
    )
    assert ("rare", "x", "y", 0, 1) in distances
    assert {row[3] for row in distances if row[:3] == ("aa", "twin", "twin2")} == {0}


def test_audit_matches_hand_computed_example(spark):
    rows = [(1, "a a a b", "en", "x"), (2, "B, c", "en", "y"), (3, "", "en", "z")]
    audit = audit_sources(
        make_documents(spark, rows), AuditConfig(1, smoothing=1, scale=100)
    )
    # Scaled frequencies of a, b, c: 58, 29, 15 in x; 21, 41, 41 in y; 34 each in z; 45, 34, 23 overall.
    assert collect_multiset(
        audit.distances.filter("source < peer"), "source", "peer", "distance"
    ) == {
        ("x", "y", 75): 1,
        ("x", "z", 48): 1,
        ("y", "z", 27): 1,
    }
    assert sorted(collect_multiset(audit.overused.drop("lang"))) == [
        ("x", "a", 13, 1),
        ("y", "b", 7, 2),
        ("y", "c", 18, 1),
    ]


def test_share_is_exact_when_product_exceeds_64_bits(spark):
    term_count = 3 * 10**15 - 6
    total_count = 9 * 10**15 - 35
    share = AuditConfig().share(lit(term_count), lit(total_count), lit(7))
    assert spark.range(1).select(share).first()[0] == 1 + 10**9 * (
        term_count + 5
    ) // (total_count + 35)


@pytest.mark.parametrize("corpus", ["sample", "mixed", "empty"])
def test_report_matches_reference_sql(spark, sample_dir, tmp_path, corpus):
    rows = mixed_rows() * 3 if corpus == "mixed" else []
    data_dir = (
        sample_dir if corpus == "sample" else write_corpus(tmp_path, documents=rows)
    )
    report_df = queries.source_divergence(spark, data_dir)
    assert_agrees_with_sql(report_df, queries.SOURCE_DIVERGENCE_SQL, data_dir)
