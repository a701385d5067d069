import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fundwatch.llm import queries
from fundwatch.sources.files import is_published
from fundwatch.sources.folders import materialize
from tests.llm.support import (
    make_documents,
    edge_case_documents,
    generate_text,
    tokenizer_file,
    write_corpus,
)
from tests.support import collect_multiset, collect_by_key

REPORTS = [
    queries.benchmark_contamination,
    queries.repeated_spans_removed,
    queries.secret_spans,
    queries.language_model_scores,
    queries.packed_pieces,
    queries.document_languages,
    queries.toxicity_scores,
    queries.near_duplicates,
    corpus_pipeline.run,
]


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 120, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    dirty_rows = [
        (100, "これは日本語の文章です", None),
        (101, clean_rows[3][1] + " again", "bb"),
        (102, f"{generate_text(102, 50)} {generate_text(500, 15)}", "aa"),
        # Fake credential for testing.
        (103, generate_text(103, 50) + ' password = "k3y-k3y-k3y"', "aa"),
    ]
    data_dir = write_corpus(tmp_path, benchmark=[(1, generate_text(500, 15))])
    docs_df = make_documents(spark, clean_rows + dirty_rows + edge_case_documents())
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        dropped = collect_multiset(docs_df, "doc_id") - collect_multiset(
            output_df, "doc_id"
        )
        dropped_by_stage[name] = Counter(doc_id for (doc_id,) in dropped.elements())
        docs_df = output_df

    assert dropped_by_stage == {
        "language_id": Counter([100, 9001, 9002, 9003, 9004, 9005, None, -(2**62)]),
        "near_dedup": Counter([101, 9007]),
        "decontamination": Counter([102]),
        "secret_scan": Counter(),
    }
    redacted_text = generate_text(103, 50) + ' password = "[SECRET]"'
    assert collect_by_key(
        docs_df.filter("doc_id BETWEEN 0 AND 999"), "doc_id", "text", "n_chars"
    ) == {
        doc_id: (text, len(text))
        for doc_id, text, _ in [*clean_rows, (103, redacted_text, "aa")]
    }
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    assert collect_multiset(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_multiset(docs_df, "doc_id")


def test_run_chains_stages_without_language_labels(spark, tmp_path):
    rows = [
        (1, generate_text(1, 30)),
        (2, generate_text(1, 30)),
        (3, generate_text(3, 30)),
        (4, "42"),
        (5, generate_text(5, 30)),
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, benchmark=[(1, generate_text(3, 10))]
    )
    packed_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(row.doc_id for row in packed_rows) == [1, 5]
    assert len({row.sequence_id for row in packed_rows}) == 1


def test_run_writes_cleaned_corpus_and_matching_sequences(spark, tmp_path):
    # Fake credential for testing.
    texts = {
        1: generate_text(1, 3000),
        2: generate_text(2, 30) + ' passphrase = "mountain river lantern"',
    }
    data_dir = write_corpus(tmp_path, documents=texts.items())
    output_dir = f"{tmp_path}/out"
    layout = (
        corpus_pipeline.run(spark, data_dir, output_dir)
        .orderBy("doc_id", "piece")
        .collect()
    )

    cleaned = collect_by_key(
        spark.read.parquet(f"{output_dir}/documents"), "doc_id", "text"
    )
    assert cleaned == texts | {
        2: texts[2].replace("mountain river lantern", "[SECRET]")
    }
    sequences = collect_by_key(
        spark.read.parquet(f"{output_dir}/sequences"), "sequence_id", "ids"
    )
    token_ids_by_doc = {doc_id: [] for doc_id in texts}
    for piece in layout:
        token_ids = np.frombuffer(sequences[piece.sequence_id], "<u4")[piece.offset :][
            : piece.length
        ]
        assert zlib.crc32(token_ids) == piece.ids_crc32
        token_ids_by_doc[piece.doc_id] += token_ids.tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in cleaned.items()
    }
    assert is_published(spark, output_dir)


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_empty_input_returns_empty_result(spark, tmp_path, report):
    assert report(spark, write_corpus(tmp_path)).collect() == []
