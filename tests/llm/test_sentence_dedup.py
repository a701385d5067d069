import random
from collections import Counter

import pytest

from fundwatch.llm.sentence_dedup import SpanConfig, remove_repeated_spans
from tests.llm.support import (
    make_documents,
    generate_chinese_text,
    edge_case_documents,
    generate_text,
)
from tests.support import collect_multiset, collect_by_key

PASSAGE_RULE = SpanConfig(passage_words=50)


def brute_force_deduplicate(
    docs: dict[int, list[str]], config: SpanConfig
) -> dict[int, str]:
    def is_span(window: list[str]) -> bool:
        n_words = len(" ".join(window).split())
        return n_words >= (
            config.min_words if len(window) >= config.sentences else config.enough_words
        )

    seen, cleaned = set(), {}
    for doc_id, sentences in sorted(docs.items()):
        duplicate_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                window = sentences[start:end]
                if is_span(window) and not (
                    is_span(window[1:]) and is_span(window[:-1])
                ):
                    if tuple(window) in seen:
                        duplicate_indices.update(range(start, end))
                    seen.add(tuple(window))
        cleaned[doc_id] = "".join(
            text for i, text in enumerate(sentences) if i not in duplicate_indices
        )
    return cleaned


def test_matches_brute_force(spark):
    rng = random.Random(1)
    config = SpanConfig(sentences=3, min_words=6, enough_words=10)
    sentence_pool = [
        generate_text(seed, size, "bb", 99) + " "
        for seed, size in enumerate([1, 1, 2, 3, 4, 6, 11])
    ]
    docs = {
        doc_id: rng.choices(sentence_pool, k=rng.randrange(12))
        for doc_id in range(80, 0, -1)
    }
    rows = [(doc_id, "".join(sentences)) for doc_id, sentences in docs.items()]
    result_df = remove_repeated_spans(make_documents(spark, rows), config)
    assert collect_by_key(result_df, "doc_id", "text") == brute_force_deduplicate(
        docs, config
    )


def test_deduplicates_shared_passage_and_preserves_short_boilerplate(spark):
    passage = generate_text(0, 54)
    footer = "Home. About us. Contact."
    rows = [
        (
            n,
            f"{generate_text(n, 27)}\n{passage}\n{generate_text(100 + n, 18)}\n{footer}",
        )
        for n in range(1, 30)
    ]
    rows.append((30, passage.upper().replace(" ", "  ")))
    result = collect_by_key(
        remove_repeated_spans(make_documents(spark, rows)),
        *("doc_id", "text", "removed_passages", "removed_chars"),
    )
    assert result[1] == (rows[0][1], 0, 0)
    assert result[30] == ("", 1, len(rows[-1][1]))
    for doc_id, text in rows[1:-1]:
        assert result[doc_id] == (text.replace(passage + "\n", ""), 1, len(passage) + 1)


def test_deduplicates_long_passages_regardless_of_sentence_boundaries(spark):
    rng = random.Random(2)
    length = PASSAGE_RULE.passage_words
    sentences = (
        generate_text(n, rng.choice([2, 9, 19, 28, 45, 300]), "aa", 300)
        for n in range(150)
    )
    source_words = " ".join(sentences).split()
    starts = {
        doc_id: rng.randrange(len(source_words) - length) for doc_id in range(1, 400)
    }
    starts |= {400: 0, 401: len(source_words) - length}
    rows = [(0, " ".join(source_words))]
    for doc_id, start in starts.items():
        rows.append(
            (
                doc_id,
                " ".join(
                    [f"a{doc_id}", *source_words[start : start + length], f"z{doc_id}"]
                ),
            )
        )
    result_df = remove_repeated_spans(make_documents(spark, rows), PASSAGE_RULE)
    cleaned = collect_by_key(result_df, "doc_id", "text")
    assert cleaned.pop(0) == rows[0][1]
    for doc_id, text in cleaned.items():
        prefix, *remaining, suffix = text.split()
        assert (prefix, suffix) == (f"a{doc_id}", f"z{doc_id}") and len(
            remaining
        ) < length


def test_deduplicates_unpunctuated_text_and_preserves_unique_content(spark):
    def generate_unpunctuated(seed: int, n_words: int) -> str:
        return generate_text(seed, n_words).replace(".", "")

    shared = generate_unpunctuated(1, 500)
    prefix = generate_unpunctuated(2, 80)
    suffix = generate_unpunctuated(3, 80)
    excerpt = " ".join(shared.split()[:39])
    rows = [
        (1, shared),
        (2, f"{prefix} {shared} {suffix}"),
        (3, f"so {excerpt} it went"),
    ]
    rows.append((4, "spam " * 5000))
    result_df = remove_repeated_spans(make_documents(spark, rows), PASSAGE_RULE)
    cleaned = collect_by_key(result_df, "doc_id", "text")
    margin = PASSAGE_RULE.passage_words - PASSAGE_RULE.stretch_words
    assert (cleaned[1], cleaned[3], cleaned[4]) == (
        shared,
        rows[2][1],
        "spam " * (1 + margin),
    )
    assert cleaned[2].startswith(prefix) and cleaned[2].endswith(suffix)
    assert len(cleaned[2].split()) <= 2 * (80 + margin)


@pytest.mark.parametrize("rule", [SpanConfig(), PASSAGE_RULE])
def test_normal_length_sentences_are_never_partially_removed(spark, rule):
    words = generate_text(1, 1900, sentence_words=19).split()
    edited = [f"new{i}" if i % 95 == 7 else word for i, word in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(edited))]
    cleaned = collect_by_key(
        remove_repeated_spans(make_documents(spark, rows), rule), "doc_id", "text"
    )
    assert cleaned[2].split() == [word for i, word in enumerate(edited) if i % 95 < 19]


def test_deduplicates_unspaced_text_and_keeps_sentences_intact_by_default(spark):
    shared = generate_chinese_text(1, 8)
    unique = f"「{generate_chinese_text(2, 1)}」"
    long_sentence = generate_text(3, 90, "aa", 90)
    rows = [
        (1, shared),
        (2, unique + shared + unique),
        (3, long_sentence),
        (4, f"and {long_sentence}"),
    ]
    cleaned = collect_by_key(
        remove_repeated_spans(make_documents(spark, rows)), "doc_id", "text"
    )
    assert cleaned == dict(rows) | {2: unique + unique}


def test_config_rejects_too_few_passage_words():
    with pytest.raises(ValueError, match="passage_words"):
        SpanConfig(min_words=30, passage_words=50)


def test_preserves_edge_case_rows_without_duplicates_across_ids(spark):
    result_df = remove_repeated_spans(make_documents(spark, edge_case_documents()))
    assert collect_multiset(result_df, "doc_id", "text") == Counter(
        edge_case_documents()
    )


def test_deduplication_prefers_non_null_doc_id(spark):
    text = generate_text(1, 45)
    result_df = remove_repeated_spans(
        make_documents(spark, [(None, text), (2**62, text)])
    )
    assert collect_by_key(result_df, "doc_id", "text") == {None: "", 2**62: text}
