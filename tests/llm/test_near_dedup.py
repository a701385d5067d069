import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fundwatch.llm.near_dedup import (
    LshConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    plan_block_comparisons,
)
from fundwatch.llm.prob_minhash import Shingles
from tests.llm.support import (
    make_documents,
    generate_chinese_text,
    edge_case_documents,
    generate_text,
)
from tests.support import collect_multiset, collect_by_key, saved_tables


def reference_probability_jaccard(left: str, right: str, width: int) -> float:
    x, y = (
        Counter(
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, 1))
        )
        for words in (left.split(), right.split())
    )
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x | y) for i in x & y)


def connected_components(n_nodes: int, edges) -> dict[int, int]:
    labels = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return dict(enumerate(labels))


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def families() -> list[str]:
    """Borderline near-duplicates, a chain of small edits, and distinct texts sharing a long passage."""
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(n % 3, 100), rng.randrange(5), rng)
        for n in range(120)
    ]
    texts.append(generate_text(3, 100))
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [f"{generate_text(4, 80)} {generate_text(100 + n, 20)}" for n in range(40)]
    rng.shuffle(texts)
    return texts


def test_similarity_equals_probability_jaccard_and_signatures_estimate_it():
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("aaaabbcd", k=size))
        for size in (0, 1, 2, 5, 20, 20, 60, 300)
    ]
    shingles = Shingles.of(pa.array(texts), 2)
    signatures = shingles.signatures(4096)
    for a, b in itertools.product(range(len(texts)), repeat=2):
        exact = reference_probability_jaccard(texts[a], texts[b], 2)
        assert shingles.similarity(a, b) == pytest.approx(exact)
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(exact, abs=0.03)


def test_signature_is_independent_of_other_texts_in_chunk():
    texts = ["", generate_text(1, 7), generate_text(2, 3000)]
    batch_signatures = Shingles.of(pa.array(texts), 5).signatures(144)
    for text, signature in zip(texts, batch_signatures):
        assert np.array_equal(
            Shingles.of(pa.array([text]), 5).signatures(144)[0], signature
        )


def test_clusters_match_all_pairs_comparison(spark, families):
    shingles = Shingles.of(pa.array(families), 5)
    pairs = itertools.combinations(range(len(families)), 2)
    expected = connected_components(
        len(families), (p for p in pairs if LshConfig().holds(shingles, *p))
    )
    clusters = cluster_near_duplicates(make_documents(spark, enumerate(families)))
    assert 40 < len(set(expected.values())) < 120
    assert collect_by_key(clusters, "doc_id", "class_id") == expected


def test_finds_bucket_edges_missed_by_pivots_with_small_blocks(spark, families):
    config = LshConfig(bands=2, rows=1)
    shingles = Shingles.of(pa.array(families), 5)
    band_keys = shingles.band_keys(2, 1)
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(families)), 2)
        if (band_keys[a] == band_keys[b]).any() and config.holds(shingles, a, b)
    ]
    clusters = cluster_near_duplicates(
        make_documents(spark, enumerate(families)), config, 10_000
    )
    assert collect_by_key(clusters, "doc_id", "class_id") == connected_components(
        len(families), edges
    )


def test_large_cluster_and_shared_passage_avoid_all_pairs_comparison(spark):
    text = generate_text(1, 150)
    passage = generate_text(2, 70)
    texts = [text] * 1000 + [f"{text} copy{n}" for n in range(1000)]
    texts += [f"{passage} {generate_text(100 + n, 30)}" for n in range(1000)]
    with saved_tables() as saved:
        clusters = cluster_near_duplicates(make_documents(spark, enumerate(texts)))
    assert collect_multiset(clusters, "class_size") == {(2000,): 2000, (1,): 1000}
    (unresolved_members,) = (table for table in saved if "size" in table.column_names)
    assert len(unresolved_members) == 0


def test_templated_pages_just_below_threshold_scale_linearly(spark):
    # Any two pages have similarity 0.75. The last page has 0.79 with each of them and too little
    # unique content to be pruned, so it must be compared with all of them.
    template = generate_text(1, 172)
    comparison_counts = []
    for n_pages in (1000, 4000):
        texts = [
            f"{template} own{n} {generate_text(100 + n, 27)}" for n in range(n_pages)
        ]
        texts.append(f"{template} last {generate_text(2, 16)}")
        with saved_tables() as saved:
            clusters = cluster_near_duplicates(make_documents(spark, enumerate(texts)))
        assert collect_multiset(clusters, "class_size") == {(1,): n_pages + 1}
        (members,) = (table for table in saved if "size" in table.column_names)
        comparison_counts.append(
            plan_block_comparisons(spark.createDataFrame(members)).count()
        )
    assert 0 < comparison_counts[1] < 4.5 * comparison_counts[0]


def test_similarity_never_exceeds_pruning_upper_bound():
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("aaaabbcd", k=rng.randrange(2, 60))) for _ in range(40)
    ]
    shingles = Shingles.of(pa.array(texts), 2)
    split_points = shingles.bounds[1:-1]
    hashes = np.split(shingles.hashes, split_points)
    weights = np.split(shingles.weights, split_points)
    for x, y in itertools.combinations(range(len(texts)), 2):
        a, b = (
            weights[i][np.isin(hashes[i], hashes[j])].sum() for i, j in ((x, y), (y, x))
        )
        assert shingles.similarity(x, y) * (a + b - a * b) <= a * b + 1e-12


def test_detects_near_duplicates_in_text_without_spaces(spark):
    text = generate_chinese_text(1, 80)
    texts = [text, text[:500] + "改" + text[501:], generate_chinese_text(2, 80)]
    clusters = cluster_near_duplicates(make_documents(spark, enumerate(texts)))
    assert collect_by_key(clusters, "doc_id", "class_id") == {0: 0, 1: 0, 2: 2}


def test_clusters_edge_case_documents(spark):
    clusters = cluster_near_duplicates(make_documents(spark, edge_case_documents()))
    blank_cluster = [(doc_id, 9001, 4) for doc_id in (9001, 9002, 9003, None)]
    singletons = [
        (doc_id, doc_id, 1) for doc_id in (9004, 9005, None, 9007, -(2**62), 2**62)
    ]
    assert collect_multiset(clusters) == Counter(
        [*blank_cluster, *singletons, (9007, 9007, 2), (9007, 9007, 2)]
    )


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    other = generate_text(2, 200)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (3, other),
    ]
    docs = make_documents(spark, [*rows, (None, "x"), (None, "x")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated, "doc_id", "text") == {
        (3, text + " more"): 1,
        (3, other): 1,
        (None, "x"): 1,
    }
