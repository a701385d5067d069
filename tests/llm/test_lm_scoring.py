import itertools
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fundwatch.llm import hidden_markov, queries
from fundwatch.llm.hidden_markov import END, HiddenMarkov
from fundwatch.llm.lm_scoring import score_documents, train_language_model
from fundwatch.llm.token_blocks import (
    END_TOKEN,
    Block,
    make_block_encoder,
    build_token_blocks,
)
from tests.llm.support import (
    assert_agrees_with_sql,
    make_documents,
    edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import collect_by_key


def random_hmm(n_states: int, n_symbols: int, seed: int) -> HiddenMarkov:
    size = n_states + 1
    transition_counts = 1 + 10 * size * np.diag(np.arange(size) > 0)
    emission_counts = np.random.default_rng(seed).uniform(1, 2, (n_symbols, size))
    return HiddenMarkov.from_counts(np.vstack([transition_counts, emission_counts]))


def forward_backward(
    hmm: HiddenMarkov, sequence: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return a sequence's log10 probability and expected counts using textbook forward-backward."""
    size = len(hmm.transition)
    forward, scales = [np.eye(size)[0]], []
    for symbol in sequence:
        joint = forward[-1] @ hmm.transition * hmm.emission[symbol]
        scales.append(joint.sum())
        forward.append(joint / joint.sum())
    counts = np.zeros((size + len(hmm.emission), size))
    backward = np.ones(size)
    for t in reversed(range(len(sequence))):
        counts[size + sequence[t]] += forward[t + 1] * backward
        transition_weights = (
            hmm.transition * hmm.emission[sequence[t]] * backward / scales[t]
        )
        counts[:size] += forward[t][:, None] * transition_weights
        backward = transition_weights.sum(axis=1)
    return np.log10(scales).sum(), counts


def test_probability_equals_sum_over_all_state_paths():
    hmm = random_hmm(2, 5, seed=1)
    sequence = np.array([3, 1, 4, 1, END])
    total = sum(
        np.prod(hmm.transition[(0, *path[:-1]), path] * hmm.emission[sequence, path])
        for path in itertools.product(range(3), repeat=len(sequence))
    )
    assert hmm.log_probabilities(sequence).sum() == pytest.approx(np.log10(total))


@pytest.mark.parametrize("lanes", [1, 4, 1024])
def test_scores_and_counts_are_independent_of_lanes_per_slice(monkeypatch, lanes):
    monkeypatch.setattr(hidden_markov, "_LANES_PER_SLICE", lanes)
    rng = np.random.default_rng(1)
    hmm = random_hmm(3, 40, seed=2)
    sequences = [
        np.append(rng.integers(1, 40, n), END)
        for n in (0, 254, 0, 3000, 1, 255, 256, 7)
    ]
    scores, counts = zip(*(forward_backward(hmm, sequence) for sequence in sequences))
    stream = np.concatenate(sequences)
    starts = np.cumsum([0, *map(len, sequences[:-1])])
    assert np.add.reduceat(hmm.log_probabilities(stream), starts) == pytest.approx(
        scores
    )
    actual_counts, actual_score = hmm.expected_counts(stream)
    assert actual_counts == pytest.approx(
        sum(counts)
    ) and actual_score == pytest.approx(sum(scores))


def test_counts_are_exact_for_slow_mixing_chain():
    # State changes are very rare, and only each sequence's last word distinguishes the states.
    transition_counts = 1 + 10**7 * np.diag([0, 1, 1])
    emission_counts = np.array(
        [[1, 0, 0], [0, 10**6, 10**6], [0, 1000, 0], [0, 0, 1000]]
    )
    hmm = HiddenMarkov.from_counts(
        np.vstack([transition_counts, emission_counts]).astype(float)
    )
    sequences = [np.array([1] * n + [last, END]) for n, last in ((2000, 2), (1500, 3))]
    scores, counts = zip(*(forward_backward(hmm, sequence) for sequence in sequences))
    actual_counts, actual_score = hmm.expected_counts(np.concatenate(sequences))
    assert actual_counts == pytest.approx(
        sum(counts)
    ) and actual_score == pytest.approx(sum(scores))


def test_expected_counts_uses_bounded_memory_on_long_sequence():
    hmm = random_hmm(8, 1000, seed=3)
    sequence = np.append(np.random.default_rng(1).integers(1, 1000, 4_000_000), END)
    tracemalloc.start()
    try:
        counts, _ = hmm.expected_counts(sequence)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts[len(hmm.transition) :].sum(axis=1) == pytest.approx(
        np.bincount(sequence)
    )
    assert peak < 150 * 2**20


def test_20_mb_text_is_fully_tokenized_in_bounded_memory():
    words = np.array([f"w{word_id:04d}" for word_id in range(5000)], object)
    word_ids = np.random.default_rng(1).integers(0, len(words), 3_400_000)
    docs = pa.record_batch({"doc_id": [1], "text": [" ".join(words[word_ids])]})
    tracemalloc.start()
    try:
        [row] = make_block_encoder(pa.array([END_TOKEN, *words]))(iter([docs]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    block = Block.of(row)
    assert np.array_equal(block.symbols[block.codes], np.append(word_ids + 1, END))
    assert peak < 250 * 2**20


def build_hmm_and_sequences(
    spark, model, texts
) -> tuple[HiddenMarkov, list[np.ndarray]]:
    """Return the HMM and each text's symbol sequence. The full vocabulary must be in `model.held`."""
    blocks = build_token_blocks(
        make_documents(spark, enumerate(texts)).coalesce(1), model.frequent["token"]
    )
    block = Block.of(blocks.toArrow().to_batches()[0])
    hmm = HiddenMarkov.from_counts(np.vstack([model.held.moves, model.held.emitted]))
    return hmm, np.split(block.symbols[block.codes], block.bounds[1:-1])


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    return [(n, generate_text(n, 160, ("aa", "bb")[n % 2])) for n in range(120)]


@pytest.fixture(scope="module")
def model(spark, corpus):
    docs = make_documents(spark, corpus).repartition(5)
    return train_language_model(docs, states=3, max_passes=1)


def test_distributed_training_pass_equals_one_baum_welch_step(spark, corpus, model):
    two_pass_model = train_language_model(
        make_documents(spark, corpus), states=3, max_passes=2
    )
    hmm, sequences = build_hmm_and_sequences(spark, model, [text for _, text in corpus])
    scores_before, counts = zip(
        *(forward_backward(hmm, sequence) for sequence in sequences)
    )
    assert np.vstack(
        [two_pass_model.held.moves, two_pass_model.held.emitted]
    ) == pytest.approx(sum(counts))
    assert two_pass_model.history == pytest.approx(
        [sum(scores_before) / model.n_tokens]
    )
    scores_after = HiddenMarkov.from_counts(sum(counts)).log_probabilities(
        np.concatenate(sequences)
    )
    assert scores_after.sum() > sum(scores_before)


def test_rare_and_unseen_words_are_scored_within_their_classes(spark, corpus, model):
    texts = [generate_text(500, 80), generate_text(501, 30, "cc"), ""]
    counts = collect_by_key(model.token_counts, "token", "occurrences")
    hmm, sequences = build_hmm_and_sequences(
        spark, model, [*texts, *(text for _, text in corpus)]
    )
    class_sizes = Counter(np.concatenate(sequences[len(texts) :]))
    expected = {}
    for n, text in enumerate(texts):
        expected[n] = forward_backward(hmm, sequences[n])[0] + sum(
            np.log10(counts.get(word, 1) / (class_sizes[symbol] + 1))
            for word, symbol in zip(text.split(), sequences[n])
            if symbol >= len(model.frequent)
        )
    scores = score_documents(make_documents(spark, enumerate(texts)), model)
    assert collect_by_key(scores, "doc_id", "score") == pytest.approx(expected)


def test_scores_are_independent_of_frequent_words_limit(spark, corpus):
    docs = make_documents(
        spark, [*corpus, (500, generate_text(500, 80)), (501, None)]
    ).repartition(3)
    scores = []
    for word_limit in (10**6, 50):
        trained = train_language_model(
            docs.filter("doc_id < 500"), 2, 0, 3, frequent_words=word_limit
        )
        assert (trained.other_words is None) == (word_limit > 50)
        scores.append(np.array(sorted(score_documents(docs, trained).collect())))
    assert np.allclose(*scores, rtol=1e-9, atol=0)


def test_training_learns_word_order_and_stops_early(spark):
    # Synthetic grammar: four word classes repeating in a fixed order.
    rng = random.Random(1)
    texts = [
        [f"{'abcd'[at % 4]}{rng.randrange(40)}" for at in range(80)]
        for _ in range(2001)
    ]
    held_out = texts.pop()
    trained = train_language_model(
        make_documents(spark, enumerate(map(" ".join, texts)))
    )
    variants = [held_out, held_out[::-1], rng.sample(held_out, len(held_out))]
    scores = score_documents(
        make_documents(spark, enumerate(map(" ".join, variants))), trained
    )
    ordered_score, *permuted_scores = [
        row.score / row.n_tokens for row in sorted(scores.collect())
    ]
    assert (
        ordered_score > -np.log10(40) - 0.1 and max(permuted_scores) < ordered_score - 1
    )
    assert len(trained.history) < 6


def test_unigram_scores_match_sql_and_model_beats_baseline_on_held_out_text(
    spark, sample_dir
):
    scores = queries.language_model_scores(spark, sample_dir)
    assert_agrees_with_sql(scores, queries.UNIGRAM_SCORES_SQL, sample_dir)
    gain = F.sum(col("score") - col("base_score")) / F.sum("n_tokens")
    assert scores.filter("held_out").agg(gain).first()[0] > 0.2


def test_edge_cases_match_sql_and_have_finite_scores(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=edge_case_documents())
    scores = queries.language_model_scores(spark, data_dir)
    assert_agrees_with_sql(scores, queries.UNIGRAM_SCORES_SQL, data_dir)
    assert all(-np.inf < row.score < 0 for row in scores.collect())


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    untrained = train_language_model(make_documents(spark, []))
    (row,) = score_documents(make_documents(spark, [(1, "a b")]), untrained).collect()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (
        3,
        0,
        0.0,
    ) and row.score < 0
