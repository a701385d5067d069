"""Tests for toxicity classification. All abusive text in this file is synthetic test data."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fundwatch.llm import queries
from fundwatch.llm.label_model import fit_label_model
from fundwatch.llm.toxicity import score_toxicity, train_toxicity_classifier
from fundwatch.llm.voters import Cues, Voters, select_predictive_cues
from fundwatch.sources.folders import Scratch
from tests.conftest import get_sample_dir
from tests.llm.support import (
    make_documents,
    edge_case_documents,
    generate_text,
    read_rows,
    table,
    write_corpus,
)
from tests.support import collect_by_key


def cues_by_word(text: str) -> list[set[str]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    return [
        {word, *(word[:n] + "*" for n in (4, 5, 6) if len(word) >= n)} for word in words
    ]


def test_voters_fire_on_words_stems_density_and_patterns():
    expected = {
        "a classic scumble on a trashcan": [],
        "Take out the TRASH.": ["dehumanising"],
        "you are an idiot, fucking loser": [
            "insults",
            "profanity",
            "much_abuse",
            "name_calling",
        ],
        "vile " + "word " * 500 + "ugly": ["disgust"],
        "JUST SHUT UP! sh*t": ["dismissal", "masked_swearing", "shouting"],
        "": [],
    }
    voters = Voters.english()
    texts = pa.array(list(expected))
    fired_voters = [
        [name for bit, name in enumerate(voters.names) if vote_mask >> bit & 1]
        for vote_mask in voters.vote(texts, Cues(texts))
    ]
    assert fired_voters == list(expected.values())


def test_label_model_recovers_accuracies_and_voter_dependency_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(100_000) < 0.2
    rates = np.array([[0.01, 0.7], [0.02, 0.6], [0.05, 0.8], [0.01, 0.5], [0.1, 0.5]])
    votes = rng.random((len(y_true), 5)) < rates[:, y_true.astype(int)].T
    votes = np.column_stack([votes, votes[:, 4] & (rng.random(len(y_true)) < 0.9)])
    vote_masks, counts = np.unique(votes @ (1 << np.arange(6)), return_counts=True)

    model = fit_label_model(vote_masks, counts, np.zeros((len(vote_masks), 2)), 6)
    assert model.positive == pytest.approx(0.2, abs=0.02)
    assert model.accuracies() == pytest.approx(
        [y_true[fired].mean() for fired in votes.T], abs=0.03
    )
    assert model.parents[5] == 4 or model.parents[4] == 5
    single_posterior, correlated_posterior = model.posterior(
        np.array([0b010000, 0b110000])
    )
    assert correlated_posterior == pytest.approx(single_posterior, abs=0.02)


def test_learns_unknown_slang_without_overfitting_to_duplicated_text(spark):
    rng = random.Random(1)

    def generate_toxic_text(seed: int) -> str:
        return " ".join(
            [generate_text(seed, 40), *(f"zorg{rng.randrange(1000)}" for _ in range(3))]
        )

    rows = [
        (n, generate_toxic_text(n) if n % 8 == 0 else generate_text(n, 40))
        for n in range(400)
    ]
    duplicated_text = generate_text(999, 40, "bb")
    rows += [(n, duplicated_text + " zorg1 zorg2") for n in range(400, 600, 8)]
    labels = [(n, int(n % 8 == 0)) for n, _ in rows[200:]]
    labels += [(0, None), (None, 1), (201, 0), (7777, 1)]
    classifier = train_toxicity_classifier(
        make_documents(spark, rows), table(spark, "labels", labels)
    )

    unseen_rows = [
        (1, generate_toxic_text(1001)),
        (2, generate_text(1002, 40)),
        (3, generate_text(1003, 200, "bb")),
    ]
    scores_df = score_toxicity(make_documents(spark, unseen_rows), classifier)
    assert collect_by_key(scores_df, "doc_id", "predicted") == {1: 1, 2: 0, 3: 0}


def test_trains_without_labels_and_does_not_flag_edge_case_rows(spark):
    rows = [(1, "you are a stupid, disgusting idiot"), *edge_case_documents()]
    docs_df = make_documents(spark, rows)
    scores = score_toxicity(docs_df, train_toxicity_classifier(docs_df)).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert [row.doc_id for row in scores if row.predicted] == [1]


def test_selects_all_predictive_cues_and_counts_duplicates_once(spark):
    rng = random.Random(1)
    slang = [
        f"{prefix}{suffix}"
        for prefix in ("zor", "blarg", "qu")
        for suffix in ("ak", "ix", "um")
    ]
    rows = [
        (f"{generate_text(n, 30)} {' '.join(rng.sample(slang, 4))}", 1.0)
        for n in range(15)
    ]
    rows += [
        (f"{generate_text(n, 30)} {'quak' * (n % 9 == 0)}", n % 2 / 10)
        for n in range(15, 150)
    ]
    rows.append((generate_text(999, 200, "bb"), 1.0))

    cue_counts, doc_freqs = Counter(), Counter()
    for text, label in rows:
        cues = [cue for word_cues in cues_by_word(text) for cue in word_cues]
        for counter, occurrences in ((cue_counts, cues), (doc_freqs, set(cues))):
            for cue in occurrences:
                counter.update({(cue, "all"): 1, (cue, "positive"): label})

    def is_predictive(cue: str) -> bool:
        prior = sum(label for _, label in rows) / len(rows)
        precision = min(doc_freqs[cue, "positive"] / doc_freqs[cue, "all"], 1 - 1e-9)
        if (
            precision <= prior
            or cue_counts[cue, "positive"] < 0.7 * cue_counts[cue, "all"]
        ):
            return False
        kl_divergence = precision * math.log(precision / prior) + (
            1 - precision
        ) * math.log((1 - precision) / (1 - prior))
        return doc_freqs[cue, "all"] * kl_divergence >= 8

    expected = sorted(filter(is_predictive, {cue for cue, _ in doc_freqs}))
    duplicates = [rows[-1]] * 40 + [(f"{rows[-1][0]} edit{n}", 1.0) for n in range(40)]
    with Scratch(spark) as scratch:
        examples_df = scratch.save(
            spark.createDataFrame(rows + duplicates, "text string, label double")
        )
        assert select_predictive_cues(examples_df, scratch) == expected
    assert len(expected) > 15 and "quak" not in expected


def test_votes_posteriors_and_scores_match_reference_implementation(spark):
    rng = random.Random(1)
    toxic_phrases = [
        "you idiot",
        "shut up",
        "vile scum",
        "zorgling",
        "WHAT IS THIS!",
        "bitching",
        "",
        "",
    ]
    texts = [
        " ".join([generate_text(n, 30), *rng.sample(toxic_phrases, n % 4)])
        for n in range(200)
    ]
    docs_df = make_documents(spark, enumerate(texts))
    labels_df = table(spark, "labels", [(n, int(n % 4 > 1)) for n in range(150)])
    classifier = train_toxicity_classifier(docs_df, labels_df)
    voters = classifier.features.voters
    model = classifier.label_model
    weights = dict(zip(classifier.features.names, classifier.weights))

    for doc_id, score in collect_by_key(
        score_toxicity(docs_df, classifier), "doc_id", "score"
    ).items():
        cue_sets = cues_by_word(texts[doc_id])
        votes = [
            sum(not word_cues.isdisjoint(lexicon.cues) for word_cues in cue_sets)
            >= max(lexicon.least_uses, lexicon.least_share * len(cue_sets))
            for lexicon in voters.lexicons.values()
        ]
        votes += [
            bool(re.search(pattern, texts[doc_id]))
            for pattern in voters.patterns.values()
        ]
        active_features = {
            f"vote:{name}" for name, vote in zip(voters.names, votes) if vote
        }.union(*cue_sets)
        margin = classifier.intercept + sum(
            weights.get(name, 0) for name in active_features
        )
        assert score == pytest.approx(1 / (1 + math.exp(-margin)))

        joint_probs = np.array([1 - model.positive, model.positive])
        for vote, parent, rates in zip(votes, model.parents, model.rates):
            vote_probs = rates[int(parent >= 0 and votes[parent])]
            joint_probs *= vote_probs if vote else 1 - vote_probs
        pattern = np.array([sum(vote << bit for bit, vote in enumerate(votes))])
        assert model.posterior(pattern)[0] == pytest.approx(
            joint_probs[1] / joint_probs.sum()
        )


@pytest.mark.parametrize("scale, least_recall", [("sf0.01", 0.6), ("sf0.1", 0.9)])
def test_held_out_precision_and_recall_on_sample_data(spark, scale, least_recall):
    data_dir = get_sample_dir(scale)
    labels = dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    scores = queries.toxicity_scores(spark, data_dir).filter("held_out").collect()
    labeled_predictions = [
        (labels[row.doc_id], row.predicted) for row in scores if row.doc_id in labels
    ]
    y_true, y_pred = np.transpose(labeled_predictions)
    assert y_true[y_pred == 1].mean() > 0.9
    assert y_pred[y_true == 1].mean() > least_recall


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    scores_df = queries.toxicity_scores(spark, small_dir)
    held_out = collect_by_key(scores_df, "doc_id", "held_out")
    original_labels = read_rows(small_dir, "labels", "doc_id", "toxic")
    flipped_labels = [
        (doc_id, toxic ^ held_out[doc_id]) for doc_id, toxic in original_labels
    ]
    docs = read_rows(small_dir, "documents", "doc_id", "text")
    rescored_df = queries.toxicity_scores(
        spark, write_corpus(tmp_path, documents=docs, labels=flipped_labels)
    )
    expected = collect_by_key(scores_df, "doc_id", "score")
    assert collect_by_key(rescored_df, "doc_id", "score") == pytest.approx(
        expected, abs=1e-4
    )
