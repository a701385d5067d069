import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from fundwatch.llm import queries
from fundwatch.llm.language_id import (
    GRAM_LENGTHS,
    RIDGE,
    identify_languages,
    filter_by_language_margin,
    train_language_classifier,
)
from tests.llm.support import (
    SYLLABLES,
    make_documents,
    edge_case_documents,
    generate_text,
    read_rows,
)
from tests.support import collect_multiset, collect_by_key

LANGUAGES = sorted(SYLLABLES)
TRAINING_ROWS = [
    (n, generate_text(n, 20, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(45)
]


def kernel(left_texts: list[str], right_texts: list[str]) -> np.ndarray:
    def extract_ngrams(text: str) -> set[bytes]:
        data = f" {text} ".encode().lower()
        return {
            data[pos : pos + n]
            for n in GRAM_LENGTHS
            for pos in range(len(data) - n + 1)
        }

    left_ngrams = list(map(extract_ngrams, left_texts))
    right_ngrams = list(map(extract_ngrams, right_texts))
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in right_ngrams]
            for a in left_ngrams
        ]
    )


@pytest.fixture(scope="module")
def classifier(spark):
    ignored_rows = [
        (100, "123", "zz"),
        (101, None, "aa"),
        (102, generate_text(1, 9), None),
        TRAINING_ROWS[0],
    ]
    return train_language_classifier(
        make_documents(spark, TRAINING_ROWS + ignored_rows)
    )


def test_matches_full_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark, classifier
):
    train_texts = [row[1] for row in TRAINING_ROWS]
    test_texts = [generate_text(900 + n, 8, LANGUAGES[n % 3]) for n in range(9)]
    labels = np.equal.outer([row[2] for row in TRAINING_ROWS], LANGUAGES)
    dual_coef = np.linalg.solve(
        kernel(train_texts, train_texts) + RIDGE * np.eye(len(train_texts)), labels
    )
    outputs = kernel(test_texts, train_texts) @ dual_coef
    scores = outputs + (1 - outputs.sum(axis=1, keepdims=True)) / 3

    predictions = identify_languages(
        make_documents(spark, enumerate(test_texts)), classifier
    )
    assert collect_by_key(predictions, "doc_id", "lang_pred", "score") == {
        n: (LANGUAGES[n % 3], pytest.approx(min(scores[n].max(), 1), abs=0.02))
        for n in range(9)
    }


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert len(predictions) == len(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.99
    )


def test_detects_rare_language_with_small_sample_and_few_landmarks(spark):
    rows = [(n, generate_text(n, 20), "aa") for n in range(300)] + [
        (300, generate_text(0, 20, "bb"), "bb")
    ]
    train_docs = make_documents(spark, rows)
    test_docs = make_documents(spark, [(1, generate_text(7, 20, "bb"))])
    model = train_language_classifier(train_docs, examples_per_language=20, landmarks=4)
    assert identify_languages(test_docs, model).first().lang_pred == "bb"


def test_edge_cases_are_undetermined_iff_they_have_no_letters(spark, classifier):
    predictions = identify_languages(
        make_documents(spark, edge_case_documents()), classifier
    ).collect()
    assert len(predictions) == len(edge_case_documents()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred not in LANGUAGES
    } == {(doc_id, 0.0) for doc_id in (9001, 9002, 9003, 9004, None)}


def test_long_text_is_not_truncated(spark, classifier):
    text = "1 " * 700_000 + generate_text(5, 30, "cc")
    assert (
        identify_languages(make_documents(spark, [(1, text)]), classifier)
        .first()
        .lang_pred
        == "cc"
    )


def test_large_text_uses_bounded_memory_and_matches_batch_prediction(classifier):
    text = "1 " * 65_534 + generate_text(5, 3, "cc") + " 1" * 70_000
    batch_prediction = classifier._predict(pa.array([text, "other"]))[0].as_py()
    large_input = pa.array([text + " 1" * 10_000_000])
    tracemalloc.start()
    single_prediction = classifier._predict(large_input)[0].as_py()
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        single_prediction == pytest.approx(batch_prediction, abs=1e-5)
        and peak < 3 * large_input.nbytes
    )


def test_exceeding_max_languages_raises(spark):
    with pytest.raises(ValueError, match="more than 2 different"):
        train_language_classifier(make_documents(spark, TRAINING_ROWS), max_languages=2)


def test_drops_texts_in_unknown_languages(spark, classifier):
    docs = make_documents(
        spark,
        [
            (1, generate_text(77, 30)),
            (2, "これは日本語の文章です"),
            (3, "42"),
            (4, None),
        ],
    )
    filtered = filter_by_language_margin(docs, classifier)
    assert filtered.columns == docs.columns and list(
        collect_multiset(filtered, "doc_id")
    ) == [(1,)]


def test_language_is_undetermined_without_training_examples(spark):
    docs = make_documents(spark, [(1, "some words")])
    assert identify_languages(docs, train_language_classifier(docs)).collect() == [
        (1, "und", 0, 0)
    ]
