import random
from collections import Counter

import pytest

from fundwatch.llm import queries
from fundwatch.llm.decontamination import (
    build_inverted_index,
    measure_contamination,
    drop_contaminated,
    find_passages,
)
from fundwatch.sources.folders import Scratch, materialize
from tests.llm.support import (
    assert_agrees_with_sql,
    make_documents,
    edge_case_documents,
    generate_text,
    table,
    write_corpus,
)
from tests.support import collect_multiset, collect_by_key


def covered_by_brute_force(docs, items, window, slop) -> set[tuple]:
    covered = set()
    for item_id, item_text in items:
        item_words = item_text.split()
        for offset in range(max(len(item_words) - window + 1, 1) if item_words else 0):
            phrase = item_words[offset : offset + window]
            for doc_id, text in docs:
                words = text.split()
                for start in (
                    pos for pos, word in enumerate(words) if word == phrase[0]
                ):
                    remaining = iter(
                        enumerate(words[start : start + len(phrase) + slop], start)
                    )
                    positions = [
                        next((pos for pos, word in remaining if word == term), None)
                        for term in phrase
                    ]
                    if None not in positions:
                        span = range(start, positions[-1] + 1)
                        exact = len(span) == len(phrase)
                        covered |= {(doc_id, str(item_id), exact, pos) for pos in span}
    return covered


@pytest.mark.parametrize("slop", [0, 2])
def test_passages_match_brute_force_across_segments_and_blocks(spark, slop):
    rng = random.Random(slop)

    def random_text(word_limit: int) -> str:
        return " ".join(rng.choices("aaabbcdefg", k=rng.randrange(word_limit)))

    docs = [(n, random_text(50)) for n in range(60)]
    items = [(n, random_text(9)) for n in range(25)]
    index = materialize(
        build_inverted_index(make_documents(spark, docs), segment_bytes=500), "index"
    )
    passages = find_passages(
        index, table(spark, "benchmark", items), 4, slop, block_bytes=100
    )
    assert index.select("segment").distinct().count() > 4
    assert {
        (row.doc_id, row.item_id, row.exact, pos)
        for row in passages.collect()
        for pos in range(row.start, row.end)
    } == covered_by_brute_force(docs, items, 4, slop)


def test_blocks_are_searched_eagerly_so_passages_survive_index_cleanup(spark):
    texts = [(n, generate_text(n, 12)) for n in range(4)]
    with Scratch(spark) as scratch:
        index = scratch.save(build_inverted_index(make_documents(spark, texts)))
        passages = find_passages(
            index, table(spark, "benchmark", texts), block_bytes=200
        )
    assert collect_multiset(passages, "doc_id", "item_id") == {
        (n, str(n)): 1 for n in range(4)
    }


def test_nine_word_overlap_is_not_a_hit_and_insertion_is_only_a_near_match(spark):
    words = generate_text(1, 10, sentence_words=99).split()
    docs = [
        (1, "Quiz: " + ", ".join(words).upper()),
        (2, " ".join(words[:9])),
        (3, " ".join(words[9:])),
        (4, " ".join([*words[:5], "really", *words[5:]])),
    ]
    items = table(spark, "benchmark", [(7, " ".join(words))])
    report = measure_contamination(make_documents(spark, docs), items)
    assert collect_by_key(
        report, "doc_id", "n_words", "n_hit", "item_ids", "nearby_item_ids"
    ) == {
        1: (11, 10, ["7"], []),
        2: (9, 0, [], []),
        3: (1, 0, [], []),
        4: (11, 0, [], ["7"]),
    }


def test_report_matches_sql_on_sample_data(spark, sample_dir):
    report = queries.benchmark_contamination(spark, sample_dir)
    assert report.filter("contaminated").count() > 0
    assert_agrees_with_sql(report, queries.BENCHMARK_CONTAMINATION_SQL, sample_dir)


def test_report_matches_sql_on_edge_cases(spark, tmp_path):
    tail = edge_case_documents()[-1][1][-200:]
    items = [(10, tail), (9, tail), (9, tail), (None, generate_text(9007, 12))]
    items += [(3, "345"), (4, None), (5, "?")]
    data_dir = write_corpus(tmp_path, documents=edge_case_documents(), benchmark=items)
    report = queries.benchmark_contamination(spark, data_dir)
    assert report.filter("contaminated").count() == 4
    assert_agrees_with_sql(report, queries.BENCHMARK_CONTAMINATION_SQL, data_dir)


def test_drop_contaminated_filters_per_row_and_preserves_columns(spark):
    docs = make_documents(spark, edge_case_documents())
    items = table(
        spark, "benchmark", [(1, generate_text(9008, 12)), (2, generate_text(9006, 12))]
    )
    clean_docs = drop_contaminated(docs, items)
    contaminated_rows = Counter(
        [(9007, generate_text(9008, 40)), (None, generate_text(9006, 40))]
    )
    assert clean_docs.columns == docs.columns
    assert (
        collect_multiset(clean_docs, "doc_id", "text")
        == Counter(edge_case_documents()) - contaminated_rows
    )


def test_empty_benchmark_produces_no_hits(spark):
    report = measure_contamination(
        make_documents(spark, [(1, "a b")]), table(spark, "benchmark", [])
    )
    assert collect_by_key(report, "doc_id", "n_words", "n_hit") == {1: (2, 0)}
